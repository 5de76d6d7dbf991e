"""The corpus queries on realistic tables, against SQL, brute force or held-out labels."""

from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pandas as pd
import pytest

from eventlake.llm import queries
from eventlake.llm.__main__ import main
from eventlake.plans.statements import read_statements
from eventlake.sources.workspace import materialize
from tests.building import rows
from tests.comparing import assert_same_rows, run_sql
from tests.llm import test_mixing, test_quality, test_simhash, test_tokens

STATEMENTS = read_statements(queries.SQL_FOLDER)


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def entries(folder):
    docs = pd.read_parquet(f"{folder}/documents.parquet").sort_values("doc_id")
    return list(zip(docs["doc_id"], docs["text"], docs["source"]))


@pytest.fixture(scope="module")
def result(request, spark, folder):
    """Run the selected tests' queries side by side, since each alone leaves most cores idle."""

    def fetch(query):
        return materialize(query(spark, folder))

    selected = " ".join(test.name for test in request.session.items)
    wanted = (query for query in queries.QUERIES if query.__name__ in selected)
    with ThreadPoolExecutor(4) as pool:
        started = {query.__name__: pool.submit(fetch, query) for query in wanted}
    return lambda name: started[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_its_statement(result, folder, name):
    assert_same_rows(result(name).toArrow(), run_sql(STATEMENTS[name], folder))


def test_quality_verdicts(result, entries):
    found = rows(result("quality_verdicts"))
    expected = [
        (doc_id, *test_quality.reference_quality_metrics(text))
        for doc_id, text, _ in entries
    ]
    assert [row[:6] for row in found] == expected
    assert all(row[6] == (row[1] < 50 or 2 * row[5] > row[1]) for row in found)


def test_simhash_groups(result, entries):
    groups = test_simhash.reference_simhash_clusters([entry[:2] for entry in entries])
    expected = [(doc_id, f"{code:016x}", least) for doc_id, code, least in groups]
    assert rows(result("simhash_groups")) == expected


def test_license_findings(result, entries):
    found = rows(result("license_findings").dropna(), "doc_id")
    mentioning = [
        (n,) for n, text, _ in entries if "License" in text or "rights reserved" in text
    ]
    assert set(found) <= set(mentioning) and len(found) >= 0.9 * len(mentioning) > 0


def test_token_checksums(result, entries):
    expected = test_tokens.reference_tokenization(
        [row[:2] for row in entries], test_tokens.tokenizer_path()
    )
    assert rows(result("token_checksums")) == [row[:4] for row in expected]


def test_source_mix(result, entries):
    test_mixing.assert_valid_mixture(result("source_mix"), entries)


def test_toxicity_is_told_on_held_out_documents(spark, data_root):
    scores = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    )
    assert list(scores["held_out"]) == [
        crc32(b"%d" % n) % 5 == 0 for n in scores["doc_id"]
    ]
    known = scores[scores["held_out"]].merge(
        pd.read_parquet(data_root / "sf0.1/labels.parquet")
    )
    hits = (known["predicted"] & known["toxic"]).sum()
    assert (
        hits >= 0.9 * known["predicted"].sum() and hits >= 0.85 * known["toxic"].sum()
    )


def test_quality_is_told_on_held_out_documents(spark, data_root):
    docs, labels = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("documents", "labels")
    )
    judged = queries.classify_quality(docs, labels.where("doc_id % 2 = 0"))
    unseen = judged.where("NOT base_failed AND doc_id % 2 = 1").join(labels, "doc_id")
    shares = (
        unseen.selectExpr("quality", "int(kept) AS kept").groupBy("quality").avg("kept")
    )
    assert dict(rows(shares)) == pytest.approx({0: 0, 1: 1}, abs=0.01)


def test_the_command_writes_a_whole_result(spark, folder, tmp_path):
    main(
        ["url_verdicts", "--data", folder, "--output", str(tmp_path / "result")], spark
    )
    pages = pd.read_parquet(f"{folder}/pages.parquet")
    assert spark.read.parquet(str(tmp_path / "result")).count() == len(pages)
