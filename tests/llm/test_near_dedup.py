from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from rollcall.llm import jobs
from rollcall.llm.chosen_path import ChosenPath
from rollcall.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.helpers import count_rows, read_rows
from tests.llm.corpus import documents, generate_text, split_words


def compare_all_pairs(texts):
    """Cluster texts by brute-force pairwise Jaccard similarity, using list indices as ids."""
    shingles = []
    for text in texts:
        words = split_words((text or "").encode().lower().decode())
        shingles.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels = list(range(len(shingles)))
    for a, b in combinations(range(len(shingles)), 2):
        if shingles[a] and 3 * len(shingles[a]) <= 4 * len(shingles[b]) <= 6 * len(
            shingles[a]
        ):
            overlap = len(shingles[a] & shingles[b])
            if 4 * overlap >= 3 * (len(shingles[a]) + len(shingles[b]) - overlap):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return Counter(
        (i, len(shingles[i]), label, i == label) for i, label in enumerate(labels)
    )


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def test_sample_matches_brute_force(spark, sample_dir):
    rows = sorted(read_rows(sample_dir, "documents"), key=lambda row: row["doc_id"])
    assert count_rows(jobs.near_copies(spark, sample_dir)) == compare_all_pairs(
        [row["text"] for row in rows]
    )


def test_edge_cases_match_brute_force(spark):
    def make_text(start, n_shingles):
        return " ".join(f"w{n}" for n in range(start, start + n_shingles + 4))

    long_text = generate_text(1, 40_000)
    texts = [
        None,
        "",
        " \n",
        "",
        "A b",
        "a\tB",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        "x " * 4,
    ]
    texts += [
        make_text(0, 100),
        make_text(0, 75),
        make_text(500, 100),
        make_text(500, 74),
        long_text,
        apply_random_edits(long_text, 1, 500),
    ]
    texts += [make_text(1000 + 10 * step, 70) for step in (3, 0, 5, 1, 4, 2)]
    assert count_rows(
        find_near_duplicates(documents(spark, texts))
    ) == compare_all_pairs(texts)


def test_large_cluster_with_outliers_is_split_into_blocks(spark):
    original = generate_text(2, 120)
    texts = [apply_random_edits(original, seed, seed % 6) for seed in range(150)] + [
        generate_text(3, 120)
    ]
    expected = compare_all_pairs(texts)
    assert 10 < sum(is_canonical for *_, is_canonical in expected) < 60
    assert (
        count_rows(
            find_near_duplicates(documents(spark, texts), ChosenPath(block_sets=16))
        )
        == expected
    )


def test_texts_sharing_only_a_template_are_not_duplicates(spark):
    texts = [
        f"{generate_text(8, 80)} {generate_text(seed, 20)}" for seed in range(100, 400)
    ]
    texts += [apply_random_edits(text, 1, 2) for text in texts[:30]]
    expected = compare_all_pairs(texts)
    assert sum(is_canonical for *_, is_canonical in expected) == 300
    assert (
        count_rows(
            find_near_duplicates(documents(spark, texts), ChosenPath(block_sets=128))
        )
        == expected
    )


def test_finds_all_pairs_in_oversized_node_at_planned_depth(spark):
    class LateSplitPath(ChosenPath):
        """Keeps all sets in one node up to the planned depth; branching further separates them."""

        roots = [2**40]

        def branch(self, nodes, rows, tokens):
            split_nodes = tokens[rows].sum(axis=1, dtype=np.uint64)
            return np.where(nodes < self.roots[0] + 2, nodes + 1, split_nodes), rows

    texts = [generate_text(seed, 100) for seed in range(20)]
    texts += [apply_random_edits(text, 1, 2) for text in texts]
    expected = compare_all_pairs(texts)
    assert sum(is_canonical for *_, is_canonical in expected) == 20
    assert (
        count_rows(
            find_near_duplicates(documents(spark, texts), LateSplitPath(block_sets=4))
        )
        == expected
    )


def test_meets_target_recall_at_similarity_threshold():
    join = ChosenPath(recall=0.9)
    rng = np.random.default_rng(4)
    roots = np.array(join.roots).view(np.uint64)
    n_matches = 0
    for _ in range(600):
        hashes = rng.integers(0, 2**63, 400).astype(np.uint64)
        tokens = np.array(
            [join.minwise_tokens(hashes[:350]), join.minwise_tokens(hashes[50:])]
        )
        initial_state = np.tile(roots, 2), np.repeat([0, 1], len(roots))
        nodes, rows = join.branch(*join.branch(*initial_state, tokens), tokens)
        is_candidate = any(join.plausible_groups(tokens, np.arange(2)))
        n_matches += is_candidate and np.isin(nodes[rows == 0], nodes[rows == 1]).any()
    assert n_matches >= 0.88 * 600


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    text = generate_text(5, 200)
    other_text = generate_text(6, 200)
    texts = [
        text,
        text,
        apply_random_edits(text, 1, 1),
        apply_random_edits(text, 2, 1),
        other_text,
        other_text,
    ]
    texts += [generate_text(7, 9), None, ""]
    docs_df = documents(spark, texts, [5, 5, 7, None, None, None, 7, 8, 8])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (5, text),
        (None, other_text),
        (7, generate_text(7, 9)),
        (8, None),
        (8, ""),
    ]
    assert count_rows(deduped_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_input_and_rejects_invalid_recall(spark):
    empty_df = documents(spark, [])
    assert (
        find_near_duplicates(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )
    with pytest.raises(ValueError):
        ChosenPath(recall=1)
