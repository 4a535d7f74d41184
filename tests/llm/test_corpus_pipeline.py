"""The corpus pipeline and its stages, on small rows made up for these tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

#: The last four columns are named like ones that operators use inside.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, spans string, size string, score int"
EXTRA = (5, "spans", "size", 7)


def _words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijäöß") for _ in range(rng.randint(2, 8))) for _ in range(n))


def _rows():
    rng = random.Random(12)
    passage = _words(rng, 70)
    texts = [_words(rng, 80) for _ in range(12)]
    texts += [texts[0], texts[1] + " more", None, "", _words(rng, 30) + " " + passage, passage + "ö" + _words(rng, 30)]
    rows = [(i, t, None if i % 5 else "en", None if i == 3 else f"s{i % 3}", len(t or ""), *EXTRA) for i, t in enumerate(texts)]
    return [*rows, rows[2], (None, "no id at all", None, None, 12, *EXTRA)]


@pytest.fixture(scope="module")
def tables(spark):
    from valustream.session import scratch_path

    path = scratch_path(spark, "corpus")
    spark.createDataFrame(_rows(), SCHEMA).repartition(3).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i != 11), None) for i in range(12)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def _unchanged(result, docs):
    assert result.schema.names == docs.schema.names
    rows = result.collect()
    assert all(tuple(r)[-4:] == EXTRA for r in rows)
    return rows


@pytest.mark.parametrize("stage", [pipeline.good_documents, pipeline.distinct_documents, pipeline.distinct_passages, pipeline.weighted_sources])
def test_columns_pass_through_unchanged(spark, tables, docs, stage):
    """No text gets broken letters, and n_chars counts what is there."""
    for r in _unchanged(stage(spark, docs, tables), docs):
        assert r.text is None or ("�" not in r.text and (r.n_chars == len(r.text)))


def test_one_near_duplicate_stays(spark, tables, docs):
    ids = Counter(r.doc_id for r in _unchanged(pipeline.distinct_documents(spark, docs, tables), docs))
    assert ids == Counter([*range(12), 14, 15, 16, 17, None])


def test_repeated_passages_go_from_all_but_the_first(spark, tables, docs):
    texts = {r[0]: r[1] for r in _rows()}
    rows = pipeline.distinct_passages(spark, docs.where("doc_id >= 14"), tables).collect()
    got = {r.doc_id: r.text for r in rows}
    assert got[16] == texts[16] and got[14] is None and got[15] == ""
    assert got[17] == texts[17][-len(got[17]) :] and got[17][0] == "ö"


def test_the_mix_takes_half_as_many_words_again(spark, tables, docs):
    words = sum(len((r[1] or "").split()) for r in _rows())
    mixed = pipeline.weighted_sources(spark, docs, tables).collect()
    assert abs(sum(len(r.text.split()) for r in mixed) - 1.5 * words) < 4


def test_all_stages_in_a_row(spark, tables, monkeypatch):
    monkeypatch.setattr(pipeline, "LEAST_QUALITY", 0.0)
    pieces = pipeline.run(spark, tables).collect()
    assert pieces and {"doc_id", "sequence_id", "ids"} <= set(pieces[0].asDict())
    assert {r.doc_id for r in pieces} <= {None, *range(18)}


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES], ids=[n for n, _ in pipeline.STAGES])
def test_empty_tables(spark, tables, docs, stage):
    assert stage(spark, docs.where("false"), tables).count() == 0


def test_tables_with_only_the_columns_needed(spark, tables, docs):
    bare = docs.select("doc_id", "text", "source")
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, bare, tables).columns == ["doc_id", "text", "source"]
