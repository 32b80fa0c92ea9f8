import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reviewprep.llm import chat, fingerprints, line_quality, mixing, near_duplicates, packing, passages, quality_rules, sharding, token_files
from reviewprep.llm.tokens import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, count long"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, a shared passage, and null, empty and blank texts."""
    pick = random.Random(1)
    word = lambda: "".join(pick.choices("abcdefgh", k=6))
    text = lambda n: " ".join(word() for _ in range(n))
    base, shared = text(200).split(), text(60)
    near = [*base]
    near[100] = "changed"
    texts = [" ".join(base), " ".join(base), " ".join(near), f"{text(80)} {shared} {text(9)}", f"{text(70)}\n{shared}", text(90), None, "", " \n", "short"]
    rows = [(i, t, "en" if i % 2 else None, "web", len(t or ""), 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_shards_are_even_and_slots_gapless(spark):
    rows = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), 99).alias("text"), F.lit("s").alias("shard_of"))
    got = sharding.kd_shards(rows, 10_000, [sharding.category("shard_of")], sharding.text_size()).collect()
    by_shard = {s: sorted(r.slot for r in got if r.shard == s) for s in range(4)}
    assert all(slots == list(range(100)) for slots in by_shard.values())


def test_near_duplicates_and_passages(docs):
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert classes == {0: 0, 1: 0, 2: 0} | {i: i for i in range(3, 10)}
    found = passages.repeated_passages(docs)
    got = {(r.doc_id, r.source_id): (r.start, r.end) for r in found.collect()}
    assert got == {(1, 0): (0, 200), (2, 0): (0, 200), (4, 3): (70, 130)}
    left = {r.doc_id: r for r in passages.without_passages(docs, found).collect()}
    assert set(left) == {0, 3, 4, 5, 6, 7, 8, 9} and len(left[4].text.split()) == 70 and left[4].n_chars == len(left[4].text)


def test_chats_read_back(spark):
    # Made-up turns that hold the format's own control strings.
    texts = ["</s>", "<s>\\l", "a\nb", None, "", "\\b<s\\>", "</s", "plain"]
    rows = [(1, i, ["user", "assistant", "a\nb", None][i % 4], t) for i, t in enumerate(texts)]
    chats = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    turns = chats.select(chat.parse(F.col("formatted")).alias("t")).first().t
    assert [tuple(t) for t in turns] == [(r or "", t or "") for _, _, r, t in rows]
    assert chat.chat_digests(chats).first().loss_chars == len("<s>\\l\\b<s\\>")


def test_pieces_and_files_hold_every_document(docs):
    path = default_tokenizer()
    pieces = packing.pack_pieces(packing.token_pieces(docs, path, 0, 64), 10, 64).collect()
    files = {r.doc_id: r for r in token_files.read_token_files(token_files.write_token_files(docs, path, 0)).collect()}
    for doc, r in files.items():
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == r.ids and own[0].doc_tokens == len(r.ids) // 4


def test_models_and_rules_on_odd_rows(spark, docs):
    judged = quality_rules.with_verdict(quality_rules.with_counts(docs))
    assert {r.doc_id for r in judged.where("kept").collect()} == {0, 1, 2, 3, 4, 5}
    labels = spark.createDataFrame([(i, int(i < 6), 0) for i in range(10)], "doc_id long, quality int, toxic int")
    scores = line_quality.with_score(docs, line_quality.train(docs, labels)).collect()
    assert len(scores) == 10 and all(0 <= r.score <= 1 for r in scores)
    mixed = mixing.mix_documents(docs, labels, mixing.DOMAINS, mixing.TARGETS).collect()
    assert len(mixed) == 10 and all(r.rate >= 0 for r in mixed)


def test_close_fingerprints_equal_a_full_search(spark):
    pick = random.Random(2)
    prints = [pick.getrandbits(63) for _ in range(20)]
    prints += [p ^ (1 << pick.randrange(63)) ^ (1 << pick.randrange(63)) for p in prints]
    table = spark.createDataFrame([(p,) for p in prints] + [(None,)], "fingerprint long")
    got = {tuple(r) for r in fingerprints.close_fingerprints(table, table).collect()}
    assert got == {(a, b) for a in prints for b in prints if (a ^ b).bit_count() <= 3}


def test_empty_tables(spark, docs):
    none, labels = docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert near_duplicates.near_duplicates(none).count() == passages.repeated_passages(none).count() == 0
    assert sharding.kd_shards(none, 10, [sharding.category("lang")], sharding.text_size()).count() == 0
    assert token_files.read_token_files(token_files.write_token_files(none, default_tokenizer(), 0)).count() == 0
    assert quality_rules.with_verdict(quality_rules.with_counts(none)).count() == 0
    assert mixing.mix_documents(none, labels, mixing.DOMAINS, mixing.TARGETS).count() == 0


def test_passages_are_found_though_earlier_documents_have_parts(spark):
    pick = random.Random(3)
    text = lambda n: ["".join(pick.choices("abcdefgh", k=6)) for _ in range(n)]
    shared = text(60)
    parts = [shared[:35], shared[-35:], shared, shared]
    rows = [(i, " ".join(text(40) + part + text(40))) for i, part in enumerate(parts, 1)]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.source_id, r.start, r.end) for r in found] == [(4, 3, 40, 100)]


def test_changed_passages_are_found(spark):
    pick = random.Random(4)
    text = lambda n: ["".join(pick.choices("abcdefgh", k=6)) for _ in range(n)]
    rows, places = [], {}
    for i in range(0, 160, 2):
        shared = text(50 + i % 31)
        # One change at each place in turn, then every 8th word, then a seventh of the words anywhere.
        changed = [i // 2 % 50] if i < 100 else range(i % 8, len(shared), 8) if i < 120 else pick.sample(range(len(shared)), len(shared) // 7)
        copy = ["changed" + str(pick.random()) if at in changed else word for at, word in enumerate(shared)]
        rows += [(i, " ".join(text(30) + shared + text(30))), (i + 1, " ".join(text(20) + copy + text(40)))]
        equal = [at for at in range(len(shared)) if at not in changed]
        if equal[-1] + 1 - equal[0] >= 50:
            places[i + 1] = i
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.source_id for r in found} == places
    assert all(r.end - r.start >= 50 and r.equal >= 0.8 for r in found)


def test_a_document_without_an_id_hides_no_passage(spark):
    shared = " ".join(f"word{i}" for i in range(60))
    rows = [(None, shared), (1, f"one {shared}"), (2, f"two {shared}")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.doc_id, r.source_id, r.start, r.end) for r in found] == [(2, 1, 1, 61)]


def test_small_sources_are_judged_by_their_own_range_too(spark):
    row = lambda source, symbols: (source, "en", 100, 500, symbols, 1, 0, 0)
    rows = [row("web", i % 5) for i in range(1000)] + [row("code", 60)] * 150 + [row("junk", 450)]
    counted = spark.createDataFrame(rows, "source string, lang string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long")
    kept = {r.source: r["count"] for r in quality_rules.with_verdict(counted).where("kept").groupBy("source").count().collect()}
    assert kept == {"web": 1000, "code": 150}


def test_clean_documents_stay_once_though_in_some_doubt(spark, tmp_dir):
    pick = random.Random(5)
    text = lambda good, poor: " ".join([f"good{i}" for i in pick.sample(range(20), good)] + [f"poor{i}" for i in pick.sample(range(20), poor)])
    texts = [text(12, 0) for _ in range(60)] + [text(0, 12) for _ in range(60)] + [text(12, 7) for _ in range(60)]
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r.doc_id for r in corpus_pipeline.mix_domains(spark, docs, tmp_dir).collect()]
    assert sorted(left) == [*range(60), *range(120, 180)]


def test_repeated_rows_and_rows_without_an_id_are_kept_once(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(1, text("a")), (1, text("a")), (None, text("b")), (None, text("a")), (2, f"{text('c')} {text('d')}"), (None, f"{text('e')} {text('d')}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(str, map(tuple, left.collect()))) == sorted(map(str, [rows[0], rows[2], rows[4], rows[5]]))
    cut = corpus_pipeline.cut_repeated_passages(spark, left, "").collect()
    assert sorted(len(r.text.split()) for r in cut) == [60, 60, 60, 120]


def test_rates_bring_tokens_to_their_targets(spark):
    # Made-up words of two kinds; labelled documents teach which kind is good.
    pick = random.Random(6)
    text = lambda kind: " ".join(f"{kind}{i}" for i in pick.choices(range(20), k=30))
    docs = spark.createDataFrame([(i, text("good" if i % 2 else "poor")) for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(100)], "doc_id long, quality int, toxic int")
    domains = {"good": "quality = 1", "poor": "quality = 0"}
    shares = []
    for targets in ({"good": 0.8, "poor": 0.2}, lambda scored: [0.8, 0.2]):
        mixed = mixing.mix_documents(docs, labels, domains, targets).collect()
        tokens = [sum(r.rate * r.n_tokens * r.posteriors[d] for r in mixed) for d in range(2)]
        shares.append(tokens[0] / sum(tokens))
    assert all(abs(share - 0.8) < 0.01 for share in shares)


def test_whole_copies_come_from_the_first_document_with_the_text(spark):
    text, short = (" ".join(f"{letter}{i}" for i in range(n)) for letter, n in (("w", 70), ("s", 40)))
    shared = " ".join(f"w{i}" for i in range(60))
    rows = [(5, text), (3, text), (9, text), (9, text), (None, text), (4, short), (6, short), (7, f"own {shared}"), (8, None), (2, None), (3, "other")]
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).distinct().collect()
    assert sorted(tuple(r) for r in found) == [(5, 0, 70, 3, 0, 70, 1.0), (7, 1, 61, 3, 0, 60, 1.0), (9, 0, 70, 3, 0, 70, 1.0)]


def test_a_short_line_of_many_documents_does_not_bring_them_all_together(spark, monkeypatch):
    # Made-up words: 80 documents with nothing in common but a line of 20 words.
    line = " ".join(f"line{i}" for i in range(20))
    rows = [(d, " ".join(f"w{d}x{i}" for i in range(60)) + f"\n{line}\n" + " ".join(f"w{d}y{i}" for i in range(60))) for d in range(80)]
    compared, stored = [], passages.stored

    def counted(df, name):
        table = stored(df, name)
        if name == "passage-pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(passages, "stored", counted)
    assert passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).isEmpty()
    assert 0 < sum(compared) < 8 * len(rows)


def test_a_passage_is_found_though_many_earlier_documents_have_its_long_parts(spark, monkeypatch):
    # Made-up words: 30 documents have one half of a passage and the start of the other, 30 more the reverse.
    shared = [f"shared{i}" for i in range(50)]
    own = lambda d, side: [f"w{d}{side}{i}" for i in range(60)]
    parts = [shared[:45] if d % 2 else shared[5:] for d in range(60)] + [shared, shared]
    rows = [(d, " ".join(own(d, "x") + part + own(d, "y"))) for d, part in enumerate(parts)]
    compared, stored = [], passages.stored

    def counted(df, name):
        table = stored(df, name)
        if name == "passage-pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(passages, "stored", counted)
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).distinct().collect()
    assert [tuple(r) for r in found] == [(61, 60, 110, 60, 60, 110, 1.0)]
    assert sum(compared) < 8 * len(rows)
