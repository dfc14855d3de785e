"""Vehicles per utility, and released overlap groups of a least size."""
from regstar.operators.serving import registrations_by_utility
from tests.helpers import rows_of


def test_vehicles_count_once_for_each_utility(spark):
    # Made-up utilities: repeated, padded, empty and missing names.
    rows = [("A||B", "Battery X"), ("B|| A ||A", "Plug-in"), ("A", "Battery X"), ("||", "Plug-in"), (None, None)]
    stage = spark.createDataFrame(rows, "electric_utility string, ev_type_full string")
    assert rows_of(registrations_by_utility(stage).collect()) == rows_of([
        ("A", 3, 2, 1, 2, 60.0), ("B", 2, 1, 1, 2, 40.0), (None, 2, 0, 2, 0, 40.0)])
