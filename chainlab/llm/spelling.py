"""Groups the spelling variants of a corpus: words one letter apart, of which one is far more frequent.

Every prefix of a word is a node of the trie of all words, every suffix one of the trie of the
reversed words. With the nodes numbered, a word without the letter at place i is the pair of integers
(node before i, node after i). Words of equal length share such a pair exactly if they differ in that
letter alone; a shorter word that has the pair with nothing left out lacks that letter alone. So an
equi-join on pairs finds all words one edit apart and no others, and a pair is shared by no more words
than there are letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from chainlab.session import cut_lineage

LETTERS = "[A-Za-zÀ-ÿ]+"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_PART = 40  # bits of a node's number below the partition that named it
_INNER = 1 << (_PART - 1)


def word_runs(documents: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", pattern: str = LETTERS) -> DataFrame:
    """(id, ``word``) for every run of letters in whole texts, repeats included, with A-Z in lower case. A NULL text has none."""
    return documents.select(id_col, F.explode(F.regexp_extract_all(F.translate(text_col, _UPPER, _UPPER.lower()), F.lit(pattern), F.lit(0))).alias("word"))


def _shared(a: str, b: str) -> int:
    """How many letters two words have in common at their start."""
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


def _inherited(edges: list[tuple[int, str, str]]) -> dict[int, tuple[list[int], str]]:
    """For each partition of sorted words: the nodes of its first word that an earlier one named, and its last word.

    ``edges`` has each partition's number, first and last word. A prefix of a partition's last word is
    named after its depth there, so that the next partition knows it without having seen the words.
    """
    found, nodes, before = {}, [0], ""
    for part, first, last in edges:
        known = nodes[: _shared(first, before) + 1]
        found[part] = (known, last)
        through = _shared(first, last)
        nodes = [known[d] if d < len(known) and d <= through else ((part + 1) << _PART) + d for d in range(len(last) + 1)]
        before = last
    return found


def trie_nodes(words: DataFrame, column: Column, name: str) -> DataFrame:
    """``words`` with ``name``, the numbers of the trie nodes on the way to ``column`` from the root, and ``name``_order.

    ``column`` must be distinct and not NULL. The words are sorted over the cluster and numbered within
    each partition; only the first and last word of a partition meet on the driver. ``name``_order grows
    with the word in code-point order.
    """
    ordered = cut_lineage(words.withColumn("__key", column).repartitionByRange("__key").sortWithinPartitions("__key"))
    ordered = ordered.withColumn("__part", F.spark_partition_id())
    edges = ordered.groupBy("__part").agg(F.min("__key"), F.max("__key")).collect()
    inherited = _inherited(sorted(map(tuple, edges)))
    columns = [*words.columns, name, f"{name}_order"]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, nodes, count = None, [], 0
        for batch in batches:
            keys, part = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1)[0].as_py() if batch.num_rows else 0
            known, last = inherited.get(part, ([], ""))
            base, paths, order = (part + 1) << _PART, [], []
            for key in keys:
                nodes = known if word is None else nodes[: _shared(key, word) + 1]
                open_until = _shared(key, last)
                nodes = nodes + [base + (d if d <= open_until else _INNER + count + d) for d in range(len(nodes), len(key) + 1)]
                count += len(key) + 1
                word = key
                paths.append(nodes)
                order.append(base + count)
            kept = [batch.column(i) for i in range(batch.num_columns - 2)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(paths, pa.list_(pa.int64())), pa.array(order, pa.int64())], columns)

    schema = words.select("*", F.array(F.lit(0).cast("long")).alias(name), F.lit(0).cast("long").alias(f"{name}_order")).schema
    return ordered.mapInArrow(number, schema)


def near_words(words: DataFrame) -> DataFrame:
    """(a, b) for all words that one inserted, deleted or replaced letter turns into each other, in both directions and once each.

    ``words`` has distinct ``word``; a and b are structs of all its columns.
    """
    forward = trie_nodes(words, F.col("word"), "starts")
    both = cut_lineage(trie_nodes(forward, F.reverse("word"), "ends"))
    own = F.struct(*words.columns, F.col("starts_order").alias("order"))
    length = F.length("word")
    # Places are counted from 0 here; starts[i] is the node of the first i letters, ends[i] of the last i.
    places = both.select(own.alias("a"), "starts", "ends", length.alias("size"), F.explode(F.sequence(F.lit(0), length)).alias("i"))
    letter, previous = (F.substring("a.word", F.col("i") + at, F.lit(1)) for at in (1, 0))
    pair = lambda size: (F.get("starts", F.col("i")).alias("start"), F.get("ends", size - F.col("i")).alias("end"))
    # Leaving out either of two equal neighbours gives the same word; the first of them stands for both.
    without = places.where("i < size").select(*pair(F.col("size") - 1), "a", ((F.col("i") == 0) | (letter != previous)).alias("first"))
    whole = places.select(*pair(F.col("size")), F.col("a").alias("b"), F.lit(True).alias("shorter"))
    others = without.select("start", "end", F.col("a").alias("b"), F.lit(False).alias("shorter")).union(whole)
    met = without.join(others, ["start", "end"]).where("IF(shorter, first, a.order <> b.order)")
    turned = F.when(F.col("shorter"), F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).otherwise(F.array(F.struct("a", "b")))
    return met.select(F.inline(turned))


def variants(occurrences: DataFrame, *, min_letters: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Per frequent word its usual spelling: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``occurrences`` has a row with ``word`` for each occurrence; NULL words are left out, and so are
    words of fewer than ``min_letters`` letters or ``min_count`` occurrences. A word's form is the most
    frequent word one edit away (of equally frequent ones the first in code-point order), if it is at
    least ``times`` times as frequent, else NULL. Its root is where following forms ends: the word
    itself, if it has none. ``n_near`` counts the words one edit away.
    """
    counts = occurrences.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)
    words = cut_lineage(counts)
    best = F.max(F.struct("b.n", (-F.col("b.order")).alias("order"), "b.word"))
    near = near_words(words).groupBy("a.word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = F.when(F.col("best.n") >= times * F.col("n"), F.col("best"))
    found = words.join(near, "word", "left").select("word", usual["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), usual["n"].alias("form_n"))
    found = cut_lineage(found)
    roots = found.select("word", F.coalesce("form", "word").alias("root"))
    while True:  # each turn doubles how many forms are followed; counts grow along them, so there are few
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = cut_lineage(roots.join(after, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        roots = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return found.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")
