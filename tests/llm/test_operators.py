"""The text operators against brute force, round trips and held-out accuracy, on rows built here."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import (
    bpe, components, exact_dedup, language_id, packing, quality, sharding, simhash, token_files, url_filter,
)
from marketlake.llm.tokens import TextEncoder, make_encoder, read_file, tokenizer_path

WORDS = "the of and house river stone light walk green seven Über café naïve don't <|endoftext|> 42 x".split()


def texts(n=60, seed=1):
    """Made-up texts, with the odd ones first: null, empty, blank, very long, repeated."""
    rng = random.Random(seed)
    made = [" ".join(rng.choices(WORDS, k=rng.randint(1, 80))) for _ in range(n)]
    return [None, "", " \n\t ", "word " * 20_000, "x" * 3000, made[0], made[0], made[0].upper(), *made]


@pytest.fixture(scope="module")
def documents(spark):
    # An extra column has a name that some operators also give to a result.
    rows = [(i, t, f"src{i % 3}" if i % 7 else None, "extra") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, shard string").repartition(3)


@pytest.fixture(scope="module")
def none(documents):
    return documents.limit(0)


@pytest.mark.parametrize("make", [TextEncoder, make_encoder])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_text_encoder_gives_the_tokenizers_ids(name, make):
    spec = read_file(tokenizer_path(name))
    encoder, library = make(spec), Tokenizer.from_str(spec)
    pieces = [*"abDEé ßÀÿ.,!?;:$&#'s\n\t 1²µªº×İΣσ\x1c\xa0", "<|endoftext|>", "'ll", " the", " Word", "e.\nThe"]
    rng = random.Random(3)
    for text in ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(3000)]:
        got = np.frombuffer(encoder.encode(text), encoder.dtype).tolist()
        assert got == library.encode(text, add_special_tokens=False).ids, text


def test_long_white_space_is_encoded_too():
    spec = read_file(tokenizer_path("byte_bpe_50k.json"))
    encoder, text = make_encoder(spec), " " * 2_000_000 + "end"
    assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == Tokenizer.from_str(spec).encode(text).ids


def test_bpe_encodes_and_decodes_as_the_library(documents):
    spec = read_file(tokenizer_path("word_bpe_49k.json"))
    library = Tokenizer.from_str(spec)
    rows = documents.select("text", bpe.encode(spec)("text").alias("ids")).select("*", bpe.decode(spec)("ids").alias("back"))
    for row in rows.collect():
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["back"] == library.decode(ids, skip_special_tokens=False)


def test_long_words_merge_in_the_same_order():
    merger = bpe.WordPieceMerger(read_file(tokenizer_path("word_bpe_49k.json")))
    rng = random.Random(5)
    for word in ["".join(rng.choices("abcehinrst", k=rng.randint(1, 60))) for _ in range(500)]:
        assert merger.merge(word) == merger._merge_long(word)


def _with_ids(documents):
    return documents.select("doc_id", "source", packing.id_bytes(read_file(tokenizer_path("word_bpe_49k.json")), 2)("text").alias("ids"))


def test_packing_places_every_id_once_and_keeps_the_mixture(documents, none, monkeypatch):
    monkeypatch.setattr(packing, "STRETCH", 5000)       # several stretches from few rows
    tokens = _with_ids(documents)
    whole = {r["doc_id"]: np.frombuffer(r["ids"], "<u2") for r in tokens.collect()}
    pieces = packing.pack(tokens, length=256).orderBy("sequence_id", "offset").collect()
    found, at = {}, 0
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4")
        assert p["sequence_id"] * 256 + p["offset"] == at and p["offset"] + len(ids) <= 256
        at += len(ids)
        found.setdefault(p["doc_id"], []).append((p["start"], ids))
    for doc_id, ids in whole.items():
        assert np.concatenate([i for _, i in sorted(found[doc_id], key=lambda x: x[0])]).tolist() == ids.tolist()
    total = {}
    for p in pieces:
        total.setdefault(p["source"], np.zeros(at // 256 + 1))[p["sequence_id"]] += len(p["ids"]) // 4
    for served in total.values():
        assert np.ptp(served[:-1]) <= 4
    assert packing.pack(_with_ids(none)).count() == 0


def test_token_files_round_trip(spark, documents, none, tmp_path):
    spec = read_file(tokenizer_path("byte_bpe_50k.json"))
    for i, rows in enumerate((documents, none)):
        token_files.write_tokens(rows, f"{tmp_path}/{i}", packing.id_bytes(spec, 2), 2)
        back = sorted(token_files.read_tokens(spark, f"{tmp_path}/{i}").collect())
        library, at = Tokenizer.from_str(spec), 0
        for got, row in zip(back, rows.orderBy("doc_id").collect(), strict=True):
            ids = [*library.encode(row["text"] or "", add_special_tokens=False).ids, 2]
            assert (got["doc_id"], got["start"]) == (row["doc_id"], at)
            assert np.frombuffer(got["ids"], "<u4").tolist() == ids
            at += len(ids)


def test_code_lengths_are_the_shortest_within_the_limit():
    lengths = token_files.code_lengths(np.array([1, 1, 2, 4, 8, 16, 0]), longest=3)
    assert lengths[-1] == 0 and lengths.max() == 3 and sum(2.0 ** -int(x) for x in lengths[:-1]) == 1
    assert (np.array([1, 1, 2, 4, 8, 16]) * lengths[:-1]).sum() == 1 * 3 + 3 + 2 * 3 + 4 * 3 + 8 * 2 + 16 * 2


def test_exact_duplicates_do_not_depend_on_the_hash(documents, none, monkeypatch):
    monkeypatch.setattr(exact_dedup, "BLOCK", 40)
    low = lambda t: (t or "").encode().lower()
    rows = documents.filter(F.coalesce(F.length("text"), F.lit(0)) < 4000)
    groups = {}
    for r in rows.collect():
        groups.setdefault(low(r["text"]), []).append(r["doc_id"])
    want = {i: (max(ids), len(ids), i == max(ids)) for ids in groups.values() for i in ids}
    few_buckets = lambda u: F.pmod(F.xxhash64(u), F.lit(7))
    for bucket in (F.xxhash64, few_buckets):
        got = exact_dedup.exact_duplicates(rows, bucket=bucket).collect()
        assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in got} == want
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_simhash_components_match_brute_force(documents, none):
    prints = {}
    for r in documents.select("doc_id", "text").collect():
        words = (r["text"] or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[r["doc_id"]] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    least = {i: i for i in prints}
    for _ in prints:
        least = {i: min(least[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = simhash.near_duplicates(documents).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == least
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == prints
    assert simhash.near_duplicates(none).count() == 0


def test_crowded_fingerprints_keep_all_their_components():
    rng = np.random.default_rng(2)
    centre = rng.integers(0, 1 << 63, 3, dtype=np.uint64)
    bits = np.uint64(1) << rng.integers(0, 64, (600, 3)).astype(np.uint64)
    prints = np.unique(centre[rng.integers(0, 3, 600)] ^ np.bitwise_or.reduce(bits, axis=1))

    def component(links):
        root = {int(p): int(p) for p in prints}
        def top(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in zip(*links, strict=True):
            root[top(int(a))] = top(int(b))
        parts = {}
        for p in root:
            parts.setdefault(top(p), set()).add(p)
        return sorted(map(sorted, parts.values()))

    i, j = np.triu_indices(len(prints), 1)
    near = np.bitwise_count(prints[i] ^ prints[j]) <= 2
    assert len(prints) > simhash.PAIRWISE
    assert component(simhash.close_links(prints, 2)) == component((prints[i[near]], prints[j[near]]))


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in components.connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 31), 1), **dict.fromkeys(range(100, 140), 100)}


def test_shards_are_balanced_and_slots_gapless(spark, documents, none):
    rows = [(i, f"g{0 if i % 3 else i}", 50 + i * 7919 % 400, 10 + i % 50) for i in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, digest string, size long, tokens long")
    placed = sharding.assign_shards(frame, "digest", "size", "tokens", shards=8).toPandas()
    by = placed.groupby("shard")
    assert len(placed) == 3000 and len(by) == 8
    assert by["size"].sum().max() <= 1.05 * by["size"].sum().min()
    assert all(sorted(s) == list(range(len(s))) for _, s in by["slot"])
    empty = none.select("doc_id", "text", F.lit(1).alias("n"))
    assert sharding.assign_shards(empty, "text", "n", "n").count() == 0


def test_bundles_and_a_hot_group_fill_shards_evenly(spark, monkeypatch):
    monkeypatch.setattr(sharding, "BUNDLES_OF_SHARD", 50)      # many groups for each bundle
    rows = spark.range(40_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string")).alias("digest"),
        (F.lit(100) + F.col("id") * 7919 % 50).alias("size"))
    sums = sharding.assign_shards(rows, "digest", "size", "size", shards=8).groupBy("shard").agg(F.sum("size").alias("n")).toPandas()
    assert len(sums) == 8 and sums["n"].max() <= 1.01 * sums["n"].mean()


def test_only_groups_too_large_for_a_shard_are_split(spark):
    names = ["hot"] * 300 + ["half"] * 50 + [f"pair{i // 2}" for i in range(200)] + [f"single{i}" for i in range(250)]
    frame = spark.createDataFrame([(i, n, 100) for i, n in enumerate(names)], "doc_id long, digest string, size long")
    placed = sharding.assign_shards(frame, "digest", "size", "size", shards=8).toPandas()
    split = placed.groupby("digest")["shard"].nunique()
    assert split["hot"] == 3 and (split.drop("hot") == 1).all()
    assert placed.groupby("shard").size().max() <= 1.05 * 100


def test_url_rules_match_a_plain_reading(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    urls = [None, "", "no scheme", "http://a.net", "http://a.NET/", "https://x.example.net/en/1?q#f", "http://example.com/de/#x",
            "http://notexample.com/de/", "ftp://b.org/fr/x", "http://b.org:80/fr/x", "a://b.net/://c.org/fr/", "x://", "http://a.net/"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")

    def judge(url):
        if not url or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return host, path, *(max(fits)[1:] if fits else (None, "allow"))

    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages, listed).collect()}
    assert got == {i: judge(u) for i, u in enumerate(urls)}
    assert {r["verdict"] for r in url_filter.judge_urls(pages, listed.limit(0)).collect()} == {"allow"}


def test_language_is_found_in_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    fold = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.fit(docs.filter(~fold))
    found = docs.filter(fold).select("lang", language_id.predict(model)("text").alias("f"))
    assert found.filter("lang is not null").agg(F.avg((F.col("lang") == F.col("f.lang")).cast("int"))).first()[0] > 0.97
    assert model.predict(None) == model.predict("12 ?!") == ("und", 0.0)
    assert language_id.fit(docs.limit(0)).predict("words") == ("und", 0.0)


def test_quality_counts_and_verdicts(spark, none):
    prose = "the old house by the river was of stone and it had a green door that is not open to us"
    rows = [None, "", prose, "a b c a b c d", "x\nx\n\nx\ny"] + ["&&& ".join(prose.split() * 4) + f" {i}" for i in range(2)]
    frame = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string").withColumn("lang", F.lit("en"))
    got = {r["doc_id"]: r for r in quality.judge(frame).collect()}
    assert [got[i]["n_words"] for i in range(5)] == [0, 0, 21, 7, 4]
    assert got[3]["n_repeat_words"] == 6 and got[4]["n_dup_lines"] == 2 and got[5]["n_symbols"] == 83 * 3
    assert not any(got[i]["kept"] for i in range(5))
    assert quality.judge(none.withColumn("lang", F.lit("en"))).count() == 0


def test_text_without_common_words_is_odd_beside_any_language(spark):
    rng = random.Random(4)
    rare = lambda: "".join(rng.choices("abdeghilmnorstu", k=rng.randint(2, 9)))

    def prose(common):      # made-up text: half of it are a few common words
        return " ".join(rng.choice(common.split()) if rng.random() < 0.5 else rare() for _ in range(300))

    rows = [("en", prose("the of and to in a is that for it"), True) for _ in range(60)]
    rows += [("it", prose("di che il per un sono mi ho si lo"), True) for _ in range(60)]
    rows += [(lang, " ".join(rare() for _ in range(300)), False) for lang in ("en", "it", None)]
    # The words of a language with one document could be its common ones.
    rows += [("seldom", " ".join(rare() for _ in range(300)), True)]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string, fine boolean")
    assert quality.judge(frame).filter("kept != fine").count() == 0


def test_small_languages_stay_and_their_junk_goes(spark):
    rng = random.Random(5)

    def prose(letters, common):     # made-up text in an invented language
        words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(150)] + rng.choices(common.split(), k=150)
        return " ".join(rng.sample(words, 300)).capitalize() + "."

    rows = [("en", prose("abdeghilmnorstu", "the of and to in a is that for it"), True) for _ in range(500)]
    rows += [("xx", prose("aeikopöüßt", "üt kö pa toi eka"), True) for _ in range(45)]
    rows += [("yy", prose("абвгдежзик", "да не би за"), True) for _ in range(3)]
    junk = [" ".join(w + "$%&" for w in rows[500][1].split()), rows[501][1].upper().replace(" ", "!! ")]
    rows += [("xx", text, False) for text in junk]
    frame = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string, fine boolean")
    assert quality.judge(frame).filter("kept != fine").count() == 0


def test_text_checksums_ignore_only_ascii_case(spark):
    from marketlake.llm.tables import lower_ascii
    row = spark.createDataFrame([("ÀB\u0130Cé",)], "t string").select(F.sha2(lower_ascii(F.col("t")), 256)).first()
    assert row[0] == hashlib.sha256("ÀB\u0130Cé".encode().lower()).hexdigest()
