"""Text operators against brute force on small made-up documents."""

from __future__ import annotations

import itertools
import os
import random
import re
import sys
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
from texts import documents

from factorframe.llm import (
    license_rules,
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    token_rollup,
    tokens,
    toxicity,
    words,
)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def texts_of(docs) -> dict[int, str]:
    return {row.doc_id: row.text or "" for row in docs.collect()}


def test_near_duplicates_equal_pairwise_comparison(docs):
    shingles = {}
    for doc_id, text in texts_of(docs).items():
        words = text.lower().split()
        shingles[doc_id] = {tuple(words[k:k + 3]) for k in range(max(len(words) - 2, 1))} if words else set()
    group = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(sorted(shingles), 2):
        both, either = len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b])
        if either and 100 * both >= 85 * either:
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    assert len(set(group.values())) < len(group) - 3
    found = near_duplicates.near_duplicates(docs, shingle_words=3, percent=85).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id, row.kept) for row in found} == {
        k: (len(shingles[k]), v, k == v) for k, v in group.items()}


def test_an_original_links_copies_that_are_not_alike_among_themselves(spark):
    # Made-up copies: each changes five words of its own, which leaves 183 of 213 shingles in common.
    rng, words = random.Random(1), [f"w{k}" for k in range(200)]
    rows = [(0, " ".join(words))]
    for copy in range(1, 1301):
        edited = {4 * place: f"e{copy}x{place}" for place in rng.sample(range(1, 49), 5)}
        rows.append((copy, " ".join(edited.get(k, word) for k, word in enumerate(words))))
    copies = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(copies, shingle_words=3, percent=85)
    assert [row.doc_id for row in found.where("kept").collect()] == [0]


def test_unrelated_documents_share_no_run(spark):
    # Made-up signatures of 60,000 unrelated documents: with 32 bits in common, a dozen pairs would meet by chance.
    hashes = np.random.default_rng(5).integers(0, 256, (60_000, 2 * near_duplicates.TREES * near_duplicates.LEVELS), np.uint8)
    signatures = spark.createDataFrame([(k, bytearray(row.tobytes())) for k, row in enumerate(hashes)], "id long, signature binary")
    regions = near_duplicates._regions(signatures)
    assert regions.groupBy("run").count().where("count > 1").count() == 0
    twice = signatures.union(signatures.where("id < 10").withColumn("id", F.col("id") + 100_000))
    alike = near_duplicates._regions(twice).groupBy("run").agg(F.collect_set("id").alias("ids")).where("size(ids) > 1")
    assert {tuple(sorted(row.ids)) for row in alike.collect()} == {(k, k + 100_000) for k in range(10)}


@pytest.mark.parametrize("length", [13, 50])
def test_repeated_passages_equal_a_table_of_all_runs(docs, length):
    first, expected = {}, {}
    for doc_id, text in sorted(texts_of(docs).items()):
        words = text.split()
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            if first.setdefault(tuple(words[k:k + length]), doc_id) < doc_id:
                gone[k:k + length] = [True] * length
        expected[doc_id] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    assert sum(removed for _, removed, _ in expected.values()) > 500
    found = repeated_passages.remove_repeated_passages(docs, min_words=length).collect()
    assert {row.doc_id: (row.n_words, row.n_removed, (row.text or "").split()) for row in found} == expected


def test_passages_of_short_runs_are_refused(docs):
    with pytest.raises(ValueError):
        repeated_passages.remove_repeated_passages(docs, min_words=3)


def test_token_ids_equal_those_of_the_tokenizers_library():
    table = tokens.WordTokens(packing.default_tokenizer())
    text = "a<|endoftext|>b İstanbul ΣΑΣ  x\x1cy é \xa0z don't I'LL 12ab\t\tfoo\nbar ½ ﬁ é 😀!?"
    expected = table.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(table.packed(text), "<u4").tolist() == expected
    assert table.packed(None) == table.packed("") == b""
    texts = pa.array(["left out", text, None, "", " \n ", "word " * 1000, "\u4e2d" * 5000])[1:]
    assert table.counts(texts).tolist() == [len(table.packed(t)) // 4 for t in texts.to_pylist()]
    assert table.counts(texts[:0]).tolist() == []


def test_packing_places_every_token_once_without_gaps(docs):
    table, capacity = tokens.WordTokens(packing.default_tokenizer()), 1024
    pieces = packing.pack_documents(docs, capacity=capacity).toPandas()
    expected = {}
    for doc_id, text in texts_of(docs).items():
        ids = table.packed(text) + np.array([1], "<u4").tobytes()
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            expected[doc_id, piece] = (at // 4, zlib.crc32(ids[at:at + 4 * capacity]))
    assert {(r.doc_id, r.piece): (r.start, r.ids_crc32) for r in pieces.itertuples()} == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        ends = sequence.length.cumsum()
        assert sequence.offset.tolist() == [0, *ends[:-1]] and ends.iloc[-1] <= capacity
    # Best fit leaves no two sequences that would fit into one.
    assert pieces.sequence_id.nunique() < 2 * pieces.length.sum() / capacity + 1


def test_bin_completion_reaches_the_optimum_best_fit_misses():
    lengths = [6, 5, 5, 4, 3, 3, 2, 2]
    assert len(packing.pack(lengths, 10)) == 3
    assert sorted(itertools.chain(*packing.pack(lengths, 10))) == sorted(lengths)
    assert packing.pack([], 10) == []


def test_quality_measures_equal_plain_counts(docs):
    found = {row.doc_id: row for row in quality.judge_documents(docs).collect()}
    for doc_id, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\f\r")]
        row = found[doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
        assert not (row.kept and row.base_failed)
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == {k for k, row in found.items() if row.kept}


def test_host_rates_are_shrunk_towards_the_mean(spark):
    rows = [("a", k < 50) for k in range(100)] + [("b", False)] * 100 + [("tiny", True), (None, True)]
    rates = {row.host: row.rate for row in quality.host_rates(spark.createDataFrame(rows, "host string, failed boolean")).collect()}
    assert set(rates) == {"a", "b", "tiny"}
    assert rates["tiny"] < 1 and rates["b"] > 0 and abs(rates["a"] - 0.5) < 0.05


def test_good_and_bad_hosts_change_the_verdict_on_a_document(spark):
    good = " ".join(f"word{k}" for k in range(60))
    soft = good + " #" * 7
    texts = {"good": [soft] + [good] * 99, "bad": [good] + ["short"] * 99,
             **{f"usual{k}": [soft] * 20 + [good] * 80 for k in range(8)}}
    rows = [(f"{host} {k}", host, text) for host, own in texts.items() for k, text in enumerate(own)]
    docs = spark.createDataFrame(rows, "doc_id string, source string, text string")
    kept = {row.doc_id for row in quality.judge_documents(docs).where("kept").collect()}
    assert {"good 0", "good 1", "usual0 99"} <= kept and not {"bad 0", "usual0 0"} & kept
    assert {row.doc_id for row in quality.keep_good_documents(docs).collect()} == kept


def test_licenses_are_labelled_and_contained_names_suppressed(spark):
    rows = [(1, "MIT License, the GNU General Public License, version 3. or Apache License"), (2, None), (3, ""),
            (4, "Licensed under the Apache License, Version 2.0"), (5, "permit licenses of mit"),
            (6, "CC BY-SA 4.0; GPL-3.0-or-later")]
    found = {row.doc_id: row for row in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (3, 0, 10)
    assert found[1].labels == "apache,gpl,gpl-3.0,mit"
    assert (found[4].base_labels, found[4].labels, found[4].score) == ("apache", "apache,apache-2.0", 1.0)
    assert [found[k].labels for k in (2, 3, 5, 6)] == ["", "", "", "cc-by-sa-4.0,gpl-3.0-or-later"]
    assert (found[2].n_words, found[2].first_word) == (0, None)


def test_licenses_are_found_without_the_word_license(spark):
    texts = {"Distributed under BSD-3-Clause": "bsd-3-clause", "MPL 2.0": "mpl-2.0", "EPL-2.0": "epl-2.0",
             "CDDL 1.0": "cddl-1.0", "EUPL 1.2": "eupl-1.2", "OFL 1.1": "ofl-1.1", "WTFPL": "wtfpl",
             "This is in the public\n# domain.": "public-domain",
             "This product includes software developed by the OpenSSL Project": "openssl"}
    found = licenses.scan_licenses(spark.createDataFrame([(text, text) for text in texts], "doc_id string, text string"))
    assert {row.doc_id: row.labels for row in found.collect()} == texts


def phrases(pattern: str) -> set[str]:
    """Texts that a rule's pattern matches: each alternative, with and without its optional parts."""
    if group := re.search(r"\(\?:([^()]*)\)(\??)", pattern):
        choices = group[1].split("|") + [""] * bool(group[2])
    elif group := re.search(r"\.\{\d+,\d+\}\?", pattern):
        choices = ["some words"]
    elif group := re.search(r"\[(\w+)\]", pattern):
        choices = list(group[1])
    elif group := re.search(r"(.)\?", pattern):
        choices = [group[1], ""]
    else:
        return {pattern}
    return set().union(*(phrases(pattern[:group.start()] + choice + pattern[group.end():]) for choice in choices))


def test_every_license_rule_fires_on_its_own_phrase_alone(spark):
    rows = [(rule["label"], text) for rule in license_rules.license_rules()
            for text in phrases(rule["pattern"].removeprefix("(?<![^ ])").removesuffix("(?![^ ])"))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "label string, text string").select(
        F.struct("label", "text").alias("doc_id"), "text")).collect()
    assert len(found) == len(rows) > 300
    assert [row.doc_id for row in found if row.doc_id.label not in row.labels.split(",")] == []


def test_mixing_repeats_small_sources_up_to_the_limit(docs):
    mixed = mixing.mix_sources(docs, max_epochs=2.0).toPandas()
    assert set(mixed.doc_id) == set(texts_of(docs))
    assert mixed.groupby("doc_id").size().max() <= 2
    tokens = {k: -(-len(v.encode()) // 4) for k, v in texts_of(docs).items()}
    budget = mixing.mix_sources(docs, budget_tokens=1000.0, entropy=1.2).toPandas()
    assert 1000 <= budget.doc_id.map(tokens).sum() <= 1000 + 5 * max(tokens.values())
    again = mixing.mix_sources(mixing.mix_sources(docs), max_epochs=1.0)
    assert again.columns.count("mix_epoch") == 1 and again.select("doc_id").distinct().count() == len(tokens)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_token_totals_follow_inserts_revisions_and_deletes(spark, docs, tmp_path):
    path = packing.default_tokenizer()
    before = token_rollup.count_tokens(docs, path)
    after = token_rollup.count_tokens(docs.where("doc_id % 5 <> 0").withColumn(
        "text", F.when(F.col("doc_id") == 7, "revised").otherwise(F.col("text"))), path)
    rollup = token_rollup.TokenRollup(spark, str(tmp_path / "totals"))
    assert rollup.totals().count() == 0
    assert rollup.commit("load", before.withColumn("sign", F.lit(1)))
    assert rollup.commit("update", token_rollup.changes(before, after))
    assert not rollup.commit("update", token_rollup.changes(before, after))
    expected = after.groupBy(*token_rollup.KEYS).agg(F.count("*").alias("documents"), F.sum("tokens").alias("tokens"))
    assert sorted(map(str, rollup.totals().collect())) == sorted(map(str, expected.collect()))


def test_toxicity_chain_on_held_out_documents(spark, docs):
    # Made-up insults mark the toxic documents.
    rows = [(k, f"{' '.join(f'w{(k * j) % 97}' for j in range(1, 40))} {'dolt' if k % 3 == 0 else ''}", int(k % 3 == 0))
            for k in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("rude", F.col("toxic"))
    chain = toxicity.fit_chain(labelled.select("doc_id", "text"), labelled.where("doc_id < 300").drop("text"), ["rude", "toxic"])
    scored = chain.score(labelled).collect()
    assert all(row.flagged == (row.doc_id % 3 == 0) for row in scored if row.doc_id >= 300)
    assert chain.score(docs).count() == docs.count()


def test_sources_without_spaces_weigh_as_much_as_their_tokens(spark):
    # Made-up texts: as many bytes with spaces as without.
    rows = [(k, "spaced" if k % 2 else "dense", "ab cd " * 50 if k % 2 else "\u4e2d\u6587" * 50) for k in range(200)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert mixed.count() == 200


def test_long_words_are_not_kept():
    hashes, table = words.WordHashes(), tokens.WordTokens(packing.default_tokenizer())
    long = "\u4e2d" * 5000
    assert hashes.of([long.encode(), b"a"]).tolist() == [hashes[long.encode()], hashes[b"a"]] and set(hashes) == {b"a"}
    assert table.packed(f"{long} a") == table.packed(long) + table.packed("a") and long not in table


def test_license_counts_without_ansi_mode(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        found = licenses.scan_licenses(spark.createDataFrame([(1, "no notice"), (2, None)], "doc_id int, text string"))
        assert [row.n_base for row in found.collect()] == [0, 0]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_pipeline_stages_keep_other_columns(spark, docs):
    import corpus_pipeline

    # Columns that stages use names of, and one that they don't know.
    wide = docs.withColumns({"n_chars": F.length("text"), "n_words": F.lit("w"), "mix_epoch": F.lit("m"),
                             "kept": F.lit("k"), "others": F.lit("o"), "host": F.lit("h")})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, wide, "")
        assert out.columns == wide.columns, name
        if name != "source mix":
            assert {tuple(r) for r in out.select("n_words", "mix_epoch", "kept", "others", "host").distinct().collect()} <= {
                ("w", "m", "k", "o", "h")}, name
        assert stage(spark, wide.limit(0), "").count() == 0
