import hashlib
import re
from random import Random

import pyarrow.parquet as pq
import pytest

from almanac.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates_job,
    mark_exact_duplicates,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_matches_brute_force_pairwise_comparison(spark, tmp_path):
    rng = Random(0)
    texts = [
        None,
        *(
            "".join(rng.choices("aAé \t\n\v\f\r\xa0", k=rng.randint(0, 5)))
            for _ in range(400)
        ),
    ]
    normalised = [re.sub("[ \t-\r]+", " ", text or "") for text in texts]
    groups = [
        [doc_id for doc_id, other in enumerate(normalised) if other == text]
        for text in normalised
    ]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_sorted_rows(
        exact_duplicates_job(spark, str(tmp_path)), *RESULT_COLUMNS, "text_sha256"
    ) == [
        (
            doc_id,
            group[0],
            len(group),
            doc_id == group[0],
            hashlib.sha256(normalised[doc_id].encode()).hexdigest(),
        )
        for doc_id, group in enumerate(groups)
    ]


def test_normalisation_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a \t\r\n b", "a\vb", "a b", " a b", "A b", None, "", " "]
    assert collect_sorted_rows(
        mark_exact_duplicates(documents(spark, enumerate(texts))),
        "doc_id",
        "keep_id",
        "group_size",
    ) == [
        *((doc_id, 0, 3) for doc_id in (0, 1, 2)),
        *((doc_id, doc_id, 1) for doc_id in (3, 4, 5)),
        (6, 6, 2),
        (7, 6, 2),
        (8, 8, 1),
    ]


def test_deduplicates_skewed_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [(None, "x"), (9, "y"), *[(n % 500 + 1, "x") for n in range(3000)]]
        )
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "x"),
        (9, "y"),
    ]


def test_empty_input(spark):
    assert mark_exact_duplicates(documents(spark, [])).isEmpty()
