"""Encoding, page texts, languages and chat turns against plain versions and round trips."""

import os
import random
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from regstar.llm import chat_format, html_extraction, language_id, sentencepiece_bpe


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


# Made-up texts: runs of spaces, line ends, control characters, bytes without a piece.
ODD = [None, "", " ", "  a  b ", "a\tb\n c\n\n", "①ﬁ é é", "▁a ▁ b", "\x00\x01a", "<s> </s> <0x41>", "    " * 30,
       "a" * 3000, "x" + " " * 40, "😀👩‍👧 漢字 ", "ababab" * 40, "the" * 200, "one two " * 5000]


def test_ids_and_texts_equal_the_library(spark, model_path):
    rng = random.Random(3)
    made = ["".join(rng.choice("ab c▁ thei\n=-.é漢") for _ in range(rng.randint(1, 50))) for _ in range(1500)]
    rows = list(enumerate(ODD + made))
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("piece", F.lit(1))
    coded = sentencepiece_bpe.encode(df, model_path)
    got = coded.withColumn("back", sentencepiece_bpe.decoded(F.col("ids"), model_path)).collect()
    sp = sentencepiece.SentencePieceProcessor(model_file=model_path)
    assert len(got) == len(rows)
    for row in got:
        want = sp.encode(row["text"] or "", add_eos=True)
        assert row["ids"] == want, row["text"]
        assert row["back"] == sp.decode(want)
    assert sentencepiece_bpe.encode(df.limit(0), model_path).count() == 0


def test_any_ids_decode_as_the_library_does(model_path):
    sp = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = sentencepiece_bpe.load_model(sentencepiece_bpe.read_model(model_path))
    rng = random.Random(5)
    for _ in range(3000):
        ids = [rng.choice([0, 1, 2, 3 + rng.randrange(256), 259, rng.randrange(32000)]) for _ in range(rng.randint(0, 6))]
        assert pieces.decode(ids) == sp.decode(ids), ids


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">We use cookies
on this long notice that has many more words than the article itself has in all of its paragraphs.</div>
<article><h2>Title &amp; more</h2><p>First   <b>bold<br>words</b> here.<p>Second &eacute; <a href="x">link</a>.</p>
<div class="comments"><p>A reader says something long about all of it, and goes on and on.</p></div></article>
<aside>More</aside><form><p>Mail</p></form><footer>&copy; x</footer></body></html>"""


def test_main_text_holds_the_article_only():
    assert html_extraction.main_text(PAGE) == "Title & more\nFirst bold words here.\nSecond é link."
    divs = "<body><div id=menu>" + "<a href=x>go there</a>" * 30 + "</div><div><div><h1>Head line of it</h1></div><div>" \
        "<p>" + "some words " * 30 + "</p><p>" + "other words " * 20 + "</p></div></div></body>"
    assert html_extraction.main_text(divs).split("\n")[0] == "Head line of it"
    assert html_extraction.main_text("<div>" * 20000 + "deep") == "deep"


def test_short_sections_beside_a_long_one_are_kept():
    def section(tag, count, length, word):
        return f"<{tag}>" + f"<p>{(word + ' ') * (length // len(word))}</p>" * count + f"</{tag}>"

    for outer in ("article", "main", "div"):
        for inner in ("section", "div"):
            page = (f"<body><{outer}><p>{'intro ' * 60}</p>{section(inner, 5, 400, 'long')}"
                    f"{section(inner, 3, 200, 'short')}</{outer}></body>")
            lines = html_extraction.main_text(page).split("\n")
            assert [line.split()[0] for line in lines] == ["intro"] + ["long"] * 5 + ["short"] * 3
    links = "<ul>" + "<li><a href=x>elsewhere</a></li>" * 9 + "</ul>"
    assert "elsewhere" not in html_extraction.main_text(f"<body>{links}<div>{section('div', 3, 200, 'text')}</div></body>")


def test_wrappers_named_like_a_menu_or_form_keep_their_article():
    text = "".join(f"<p>{'some words ' * 20}</p>" for _ in range(4))
    want = html_extraction.main_text(f"<body><div>{text}</div></body>")
    assert want.count("\n") == 3
    side = "<div class='sidebar'><p>Beside it</p></div><div class='main-menu'>Menu</div>"
    for page in (f"<div class='content has-sidebar'>{text}</div>", f"<form id=aspnetForm><div>{text}</div>{side}</form>",
                 f"<div class=widget><article>{text}</article></div>", f"<div class='page-content sidebar'>{text}</div>",
                 text.replace("<p>", "<div class=elementor-widget><p>").replace("</p>", "</p></div>")):
        assert html_extraction.main_text(f"<body>{side}{page}</body>") == want, page
    # Readers' comments, made up for the test, are longer than the article.
    replies = "<div class=comments-area>" + "<article class=comment><p>A reader disagrees.</p></article>" * 200 + "</div>"
    assert html_extraction.main_text(f"<body><div>{text}</div>{replies}</body>") == want
    assert html_extraction.main_text(f"<body><div class=ad>{text}</div><article><p>Short.</p></article></body>") == "Short."


def test_pages_without_text_are_empty(spark):
    rows = [(1, None), (2, ""), (3, "<p></p>"), (4, "plain"), (5, "<p>a</p><p"), (5, "<script>x")]
    df = html_extraction.extract_text(spark.createDataFrame(rows, "page_id long, html string"))
    assert sorted((r["page_id"], r["text"]) for r in df.collect()) == [
        (1, ""), (2, ""), (3, ""), (4, "plain"), (5, ""), (5, "a")]


def test_blocks_give_the_same_chances_as_one_pass():
    rng = np.random.default_rng(0)
    scores, moves, ends = rng.random((300, 3)) + .1, rng.random((3, 3)) + .1, np.array([1, 1, 70, 200, 300])
    got, begin = language_id.forward_backward(scores, ends, moves)[0], 0
    for end in ends:
        part = scores[begin:end]
        if len(part):
            ahead, behind = [part[0] * moves.sum(axis=0)], [np.ones(3)]
            for k in range(1, len(part)):
                ahead.append((ahead[-1] @ moves) * part[k])
                behind.append(moves @ (part[-k] * behind[-1]))
                ahead[-1] /= ahead[-1].sum()
                behind[-1] /= behind[-1].sum()
            both = np.array(ahead) * np.array(behind[::-1])
            assert np.allclose(both / both.sum(axis=1, keepdims=True), got[begin:end])
        begin = end


def test_languages_of_held_out_and_switching_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.fit_languages(docs.filter("doc_id % 3 != 1"), per_language=100)
    told = language_id.with_language(docs.filter("doc_id % 3 = 1"), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in told]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 -- 34"), (4, "the of and " * 40 + "der die und " * 40)],
                                "doc_id long, text string")
    found = {r["doc_id"]: r for r in language_id.with_word_languages(
        language_id.with_language(odd, model), model).collect()}
    assert [found[k]["lang_pred"] for k in (1, 2, 3)] == ["und"] * 3 and found[3]["score"] == 0
    words = found[4]["word_languages"]
    assert words[10] == "en" and words[-10] == "de" and 0.4 < found[4]["score"] < 0.6


def test_a_model_without_labels_finds_nothing(spark):
    df = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language_id.with_language(df, language_id.fit_languages(df)).first()["lang_pred"] == "und"


# Made-up chat turns, some of which pose as control strings.
TURNS = [(1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"), (1, 0, "user", "<\\|im_end|> a\\b <|"),
         (2, None, "user", None), (2, 0, None, "x"), (2, 0, None, "x"), (None, 3, "a\nb\\n", "é\n\n")]


def test_turns_read_back_as_they_were(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    rows = {r["conv_id"]: r for r in chat_format.format_conversations(df).collect()}
    assert chat_format.turns_of(rows[1]["formatted"]) == [("user", TURNS[1][3]), ("assistant", TURNS[0][3])]
    assert chat_format.turns_of(rows[2]["formatted"]) == [("", "x"), ("", "x"), ("user", "")]
    assert chat_format.turns_of(rows[None]["formatted"]) == [("a\nb\\n", "é\n\n")]
    span = rows[1]["loss_spans"][0]
    learned = rows[1]["formatted"][span["start"]:span["start"] + span["chars"]]
    assert chat_format.unescape(learned) == TURNS[0][3] and rows[2]["loss_spans"] == []


def test_parts_become_placeholders_with_token_counts(spark):
    parts = [("text", "see ", None, None, None, None, None), ("image", None, "i.png", 56, 29, None, None),
             ("audio", None, "a.wav", None, None, 2.5, None), ("document", None, "d.pdf", None, None, None, 3)]
    df = spark.createDataFrame([(1, 0, "user", parts), (1, 1, "assistant", [])],
                               f"conv_id long, turn long, role string, content {chat_format.PARTS}")
    row = chat_format.format_conversations(df, content="content").first()
    assert "see <|image_1|><|audio_2|><|document_3|><|im_end|>" in row["formatted"]
    assert [(a["uri"], a["tokens"]) for a in row["attachments"]] == [("i.png", 4), ("a.wav", 63), ("d.pdf", 1536)]
    for a in row["attachments"]:
        assert row["formatted"][a["start"]:].startswith(f"<|{a['type']}_{a['number']}|>")


@pytest.mark.parametrize("page, lines", [
    ("<center>" * 100_000 + "x", 1), ("<p>x<div>" + "<center>" * 100_000 + "</q></li>" * 10_000, 1),
    ("<div><p>x" * 50_000, 50_000)])
def test_badly_nested_pages_take_linear_time(page, lines):
    started = time.process_time()
    assert html_extraction.main_text(page) == "\n".join("x" * lines)
    assert time.process_time() - started < 20  # a scan of all open elements for each tag takes minutes


def test_words_keep_their_marks_and_need_a_letter():
    assert language_id.words_of("\u00bd \u00b2 7 \u0939\u093f\u0928\u094d\u0926\u0940 na\u00efve") == [
        "\u0939\u093f\u0928\u094d\u0926\u0940", "na\u00efve"]


def test_a_language_with_only_long_texts_is_learned(spark):
    """Made-up languages: one of short texts, one of very long ones."""
    rows = [(k, "aba bab abba baab " * 9, "short") for k in range(20)]
    rows += [(k, "xyx yxy xyyx yxxy " * 3000, "long") for k in range(20, 24)] + [(99, None, "long"), (98, "", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(df)
    assert model.labels == ["long", "short"]
    asked = spark.createDataFrame([(1, "bab abba"), (2, "yxy xyyx " * 50_000), (3, "\u00bd"), (4, None)], "k long, text string")
    found = {r["k"]: r["lang_pred"] for r in language_id.with_language(asked, model).collect()}
    assert found == {1: "short", 2: "long", 3: "und", 4: "und"}
    with pytest.raises(ValueError, match="more than 1 languages"):
        language_id.fit_languages(df, most_languages=1)
