"""Loading documents into bronze tables that several loaders share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstar.functions.times import run_time
from regstar.plans.audit import AUDIT_COLUMNS, numbered_log
from regstar.plans.shared_tables import SharedTables
from regstar.sources import bronze


def load_documents(tables: SharedTables, key: str, documents: DataFrame, records: DataFrame, loader: int) -> bool:
    """Append documents, their records and an audit row for each, all in one commit.

    ``key`` names the load: a loader that tries again under the same key adds nothing.
    Documents that occur repeatedly are loaded as often. Returns False if the load was
    done before.
    """
    log = bronze.audit_rows(bronze.documents_with_counts(documents, records), run_time())
    return tables.append(key, {"documents": documents, "records": bronze.flatten_records(documents, records),
                               "log": log.withColumn("loader", F.lit(loader).cast("bigint"))})


def load_log(tables: SharedTables) -> DataFrame:
    """The audit rows of all loads, each with the loader that did it."""
    return numbered_log(tables).select(*AUDIT_COLUMNS, "loader")
