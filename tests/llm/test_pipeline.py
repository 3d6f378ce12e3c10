"""Pipeline stages on documents made up for the test, odd rows included."""

import random

import pytest

import corpus_pipeline as P

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RNG = random.Random(1)
WORDS = "the river ran past old mill and people of town came to see it in evening with lamps boats songs".split()


def prose(n=80):
    return " ".join(RNG.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    long, mail = prose(120_000), prose() + " write to ann@example.com"
    texts = [(1, prose()), (2, prose()), (3, mail), (4, long), (None, prose()), (None, mail), (5, None), (6, "")]
    texts += [(10, texts[0][1]), (11, texts[0][1] + " again"), (2, texts[1][1]), (12, "$$ ## " * 60)]
    return [(i, t, "en", "web" if (i or 0) % 2 else None, len(t or "")) for i, t in texts]


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_quality_keeps_prose_in_any_language(spark):
    russian = " ".join(RNG.choice("река текла мимо старой мельницы люди города пришли вечером смотреть огни лодки песни".split()) for _ in range(80))
    finnish = " ".join(RNG.choice("joki virtasi vanhan myllyn ohi ihmiset tulivat illalla katsomaan valoja veneet laulut kylä".split()) for _ in range(80))
    rows = [(1, russian, None), (2, russian, "ru"), (3, finnish, "fi"), (4, prose().upper(), "en"), (5, finnish, "en"), (6, prose(), None)]
    docs = frame(spark, [(i, t, lang, "s", len(t)) for i, t, lang in rows])
    kept = P.keep_quality(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3, 4, 6}


def test_one_row_of_each_group_stays(spark, rows):
    docs = frame(spark, rows)
    kept = P.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    ids = sorted((r["doc_id"] for r in kept.collect()), key=str)
    # 10 and 11 copy 1; 2 is repeated; 5 and 6 are both without words; two rows have no id.
    assert ids == sorted([1, 2, 3, 4, 5, 12, None, None], key=str)


def test_every_row_is_redacted_by_its_own_text(spark):
    texts = [(1, "a@example.com first"), (1, "then b@example.com"), (None, "c@example.com"), (2, None), (3, "clean")]
    got = P.redact_personal_data(spark, frame(spark, [(i, t, "en", "s", len(t or "")) for i, t in texts]), "")
    found = sorted(((r["text"], r["n_chars"]) for r in got.collect()), key=str)
    assert found == sorted([("<email> first", 13), ("then <email>", 12), ("<email>", 7), (None, 0), ("clean", 5)], key=str)


def test_named_secrets_may_be_short(spark):
    # Made-up passwords.
    texts = ["password=summer24", "my pwd hunter2 works", "the secret garden", "token: abc123x", "a key part of the plan", "password: none"] + ["x"] * 20
    got = P.redact_personal_data(spark, frame(spark, [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]), "")
    text = {r["doc_id"]: r["text"] for r in got.collect()}
    assert [text[i] for i in range(6)] == ["password=<secret>", "my pwd <secret> works", texts[2], "token: <secret>", texts[4], texts[5]]


def test_mix_and_tokens_cover_all_rows(spark, rows):
    docs = frame(spark, [r for r in rows if r[0] != 4])
    mixed = P.mix(spark, docs, "")
    assert mixed.columns == docs.columns
    assert {r["text"] for r in mixed.collect()} <= {r[1] for r in rows}
    tokens = P.tokenise(spark, docs, "")
    assert tokens.count() == docs.count() and tokens.where("NOT round_trip").count() == 0


def test_whole_pipeline(spark, rows, tmp_path):
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    out = P.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in out} <= {1, 2, 3, 4, None}
    frame(spark, rows).limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert P.run(spark, f"{tmp_path}/none").count() == 0
