"""Chat formatting, URL verdicts, page texts and token ids, on rows made up for these tests."""

from __future__ import annotations

import os

import pytest
import sentencepiece

from chainlab.llm import chat_threads, html_text, sentencepiece_codec, url_filter


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, "user", "root", 1.0), (1, 2, 1, "assistant", "good", 5.0), (1, 3, 1, "assistant", "bad", 0.0), (1, 4, 2, "user", "thanks", None), (2, 1, 9, "user", None, 0.0)]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    back = chat_threads.read_back(chat_threads.format_conversations(table, per_tree=None), "tree_id", "rank").collect()
    assert {(r.tree_id, r["rank"]): [t.text for t in r.turns] for r in back} == {(1, 1): ["root", "good", "thanks"], (1, 2): ["root", "bad"], (2, 1): [""]}


def test_a_long_conversation_stays_whole(spark):
    turns = spark.createDataFrame([(1, i, "user" if i % 2 else "assistant", f"t{i}") for i in range(300)], "conv_id long, turn long, role string, text string")
    (row,) = chat_threads.read_back(chat_threads.format_conversations(chat_threads.reply_trees(turns)), "tree_id").collect()
    assert [t.text for t in row.turns] == [f"t{i}" for i in range(300)] and row.learnt == "".join(f"t{i}" for i in range(0, 300, 2))


@pytest.mark.parametrize("text", ["", "\\", "<|end|>", "\\|", "<|user|>a<|end|>", "a\\|b\\\\|\n<", "é|"])
def test_markers_in_texts_survive(text):
    formatted, spans = chat_threads.format_turns([("user|>", text), ("assistant", text)])
    assert chat_threads.parse_turns(formatted) == [("user|>", text), ("assistant", text)]
    assert [chat_threads.unescape(formatted[a:b]) for a, b in spans] == [text]


def test_rules_and_unwanted_words(spark):
    urls = [(1, "http://a.example.org/es/1"), (2, "https://X.ORG/es/"), (3, None), (4, "no address"), (5, "http://x.org"), (6, "http://cheappills.net/a"), *((i, f"http://news{i}.net/world") for i in range(10, 30))]
    pages = spark.createDataFrame([(i, u, "<p>cheap pills cheap pills news world</p>") for i, u in urls], "page_id long, url string, html string")
    rules = [url_filter.Rule("allow", "org/"), url_filter.Rule("block", "example.org/es/")]
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert {i: found[i].rule for i in range(1, 7)} == {1: "example.org/es/", 2: "org/", 3: None, 4: None, 5: None, 6: None}
    assert (found[1].verdict, found[2].verdict, found[6].verdict, found[10].verdict) == ("block", "allow", "block", "allow")
    assert (found[2].host, found[4].host, found[4].path) == ("x.org", "", "") and "pills" in found[6].words


def test_each_word_of_a_url_has_its_own_weight(spark):
    # gravp is made up: the last 18 bits of its xxhash64 are those of casino
    names = ["casino"] * 20 + ["meadow"] * 20 + ["gravp"]
    pages = spark.createDataFrame([(i, f"http://{name}/{i}", "") for i, name in enumerate(names)], "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judge_urls(pages, []).collect()}
    for i, name in enumerate(names):
        blocked, allowed = (20, 0) if name == "casino" else (0, names.count(name))
        odds = 21 / 22 * ((blocked + 1) / (20 + 3 + 1)) / ((allowed + 1) / (21 + 3 + 1))
        assert found[i].words == [name] and found[i].score == pytest.approx(odds / (1 + odds))
        assert found[i].verdict == ("block" if name == "casino" else "allow")


def test_page_layout():
    page = "<title>T</title><body>Hi <b>you</b><p>One<p>Two &amp; 3<ul><li>a<li>b</ul><table><tr><th>Name<th>Qty<tr><td>apple pie<td>2</table><div hidden>no</div><script>x='</p>'</script>end"
    assert html_text.visible_text(page) == "Hi you\n\nOne\n\nTwo & 3\n\n  - a\n  - b\n\nName       Qty\napple pie  2\n\nend"
    assert html_text.visible_text(None) == html_text.visible_text("") == ""


def test_token_ids_equal_the_library(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    model = os.path.join(folder, "piece_bpe_32k.model")
    texts = ["  a  b\n c\t d  ", "", "x", "   ", "日本語 𝒳", "<s> </s> <unk> <0x0A>", None, "é" * 50]
    encoded = sentencepiece_codec.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert {r.doc_id: r.tokens for r in encoded.collect()} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in sentencepiece_codec.decode(encoded, model).collect()} == {i: t or "" for i, t in enumerate(texts)}
