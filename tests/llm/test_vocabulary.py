import math
from collections import Counter

import numpy as np
import pytest

from almanac.llm.class_tree import UNKNOWN_ID
from almanac.llm.vocabulary import END, Vocabulary
from tests.llm.support import documents
from tests.support import collect_sorted_rows, get_shuffle_keys


def test_encode_preserves_order_of_joined_and_unknown_tokens_without_shuffling_text(
    spark,
):
    training_text = "often " * 20 + "rare twice twice"
    vocabulary = Vocabulary.of(
        documents(spark, [(1, training_text)]).select("text"), max_listed=1
    )
    assert vocabulary.listed["token"].to_pylist() == ["often"]

    texts = {
        1: "new rare often new twice new",
        2: "",
        3: "new",
        None: "twice often rare",
    }
    encoded = vocabulary.encode(
        documents(spark, [*texts.items(), (1, texts[1])])
        .select("doc_id", "text")
        .coalesce(1)
    )
    assert "text" not in get_shuffle_keys(encoded)
    token_to_id = dict(collect_sorted_rows(vocabulary.table, "token", "id"))
    counts = Counter([*training_text.split(), END])
    rows = collect_sorted_rows(encoded)
    assert [row[0] for row in rows] == [1, 1, 2, 3, None]
    for doc_id, ids, n_tokens, n_known, log_counts in rows:
        tokens = [*texts[doc_id].split(), END]
        assert np.frombuffer(ids, vocabulary.id_type).tolist() == [
            token_to_id.get(token, UNKNOWN_ID) for token in tokens
        ]
        assert (n_tokens, n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert log_counts == pytest.approx(
            sum(math.log10(counts[token] + 1) for token in tokens)
        )
