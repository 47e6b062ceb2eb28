"""Near-duplicate detection using a Chosen Path similarity join over word shingles.

Each document is represented by its set of distinct shingles, after ASCII lowercasing. A text
shorter than one shingle uses its whole word sequence instead. Two documents share an edge if their
full sets meet the similarity threshold, and each connected component is a duplicate group. Null or
blank texts have no shingles and no edges.

Identical sets are deduplicated first. The remaining sets start at the roots of the trees in
:mod:`rollcall.llm.chosen_path`, and each of two passes descends a few levels:

1. Nodes whose sets are already in one component are resolved. Most contain a single set.
2. Small nodes are compared exhaustively, first on minwise tokens and then on the full sets.
3. In a large node, the component with the highest weight is the *core*. The other sets (the *rest*)
   are compared with the core block by block, then move on to the next pass without it.

Descending further would separate too many similar pairs to meet the recall target. A third pass
therefore stays in the unresolved nodes and also compares their non-core blocks with each other.

As a result, a large cluster of near-duplicates is connected through its first core set in linear
time, task memory is bounded by the block size, and tasks emit spanning trees instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, monotonically_increasing_id

from rollcall.functions.literals import to_named_columns
from rollcall.llm.chosen_path import ChosenPath
from rollcall.llm.texts import wrap_row_in_struct, apply_to_text, to_list
from rollcall.operators.bloom import BloomFilter
from rollcall.operators.components import connected_components
from rollcall.operators.joins import lookup_join
from rollcall.session import materialize_with_metrics, scratch_table

# Forms a composite key with ``doc_id`` to distinguish rows whose ids are duplicated or null.
_TEXT_HASH = "xxhash64(text)"


def find_near_duplicates(
    docs: DataFrame, chosen_path: ChosenPath = ChosenPath()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the duplicate group. ``kept`` is true for every row with
    that id, so duplicate rows get the same result. A null id is the minimum only if the group has
    no other id. Other columns are ignored, and empty input returns an empty result.
    """
    sketches = _compute_sketches(docs, chosen_path)
    grouped = lookup_join(
        sketches.drop("tokens"),
        _find_duplicate_groups(docs, sketches, chosen_path),
        ["fingerprint"],
    )
    min_doc_id = "coalesce(component_id, doc_id)"
    result_cols = to_named_columns(
        component_id=min_doc_id, kept=f"doc_id <=> {min_doc_id}"
    )
    return grouped.select("doc_id", "n_shingles", *result_cols)


def drop_near_duplicates(
    docs: DataFrame, chosen_path: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep exactly one row per duplicate group, the one with the minimum id, with columns unchanged.

    Rows without words are always kept. Most rows without a duplicate are never shuffled.
    """
    sketches = _compute_sketches(docs, chosen_path)
    join_keys = ["doc_id", "text_hash"]
    fingerprints = sketches.select(*join_keys, "fingerprint")
    grouped = lookup_join(
        fingerprints,
        _find_duplicate_groups(docs, sketches, chosen_path),
        ["fingerprint"],
        "inner",
    )
    grouped = scratch_table(grouped.select(*join_keys, "label").distinct())

    bloom_key = f"xxhash64({', '.join(join_keys)})"
    rows = wrap_row_in_struct(docs).select(
        "doc_id", "doc", *to_named_columns(text_hash=_TEXT_HASH)
    )
    rows = BloomFilter(grouped, bloom_key).mark(rows, bloom_key, "suspect")
    candidates = rows.filter("suspect").withColumn("own", monotonically_increasing_id())
    candidates = scratch_table(candidates)
    deduplicated = (
        lookup_join(candidates, grouped, join_keys, null_safe=True)
        .groupBy("label", expr("IF(label IS NULL, own, 0)"))
        .agg(
            *to_named_columns(
                doc="min_by(doc, struct(doc_id IS NULL, doc_id, text_hash))"
            )
        )
    )
    return (
        rows.filter("NOT suspect")
        .select("doc")
        .union(deduplicated.select("doc"))
        .select("doc.*")
    )


def _compute_sketches(docs: DataFrame, chosen_path: ChosenPath) -> DataFrame:
    """Compute each row's shingle count, 128-bit fingerprint, minwise tokens and unique row id."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        rows = [
            (
                len(shingles),
                _fingerprint(shingles),
                chosen_path.minwise_tokens(shingles).tobytes(),
            )
            for shingles in chosen_path.shingle_sets(texts)
        ]
        return pa.StructArray.from_arrays(
            list(zip(*rows)), ["n_shingles", "fingerprint", "tokens"]
        )

    sketch_col = apply_to_text(
        sketch_batch, "n_shingles bigint, fingerprint binary, tokens binary"
    )
    return scratch_table(
        docs.select(
            "doc_id",
            *to_named_columns(text_hash=_TEXT_HASH),
            sketch_col.alias("sketch"),
        ).selectExpr(
            "doc_id", "text_hash", "sketch.*", "monotonically_increasing_id() AS serial"
        )
    )


def _find_duplicate_groups(
    docs: DataFrame, sketches: DataFrame, chosen_path: ChosenPath
) -> DataFrame:
    """Return ``fingerprint``, ``label`` and ``component_id`` for sets in multi-row groups."""
    by_fingerprint = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "tokens"
    )
    agg_cols = to_named_columns(
        set_id="min(serial)", first_doc="min(doc_id)", copies="count(*)"
    )
    sets = scratch_table(by_fingerprint.agg(*agg_cols))
    labelled = scratch_table(
        sets.join(_label_components(docs, sets, chosen_path), "set_id", "left")
        .filter("label IS NOT NULL OR copies > 1")
        .selectExpr("fingerprint", "first_doc", "coalesce(label, set_id) AS label")
    )
    component_ids = labelled.groupBy("label").agg(
        *to_named_columns(component_id="min(first_doc)")
    )
    return lookup_join(labelled.drop("first_doc"), component_ids, ["label"])


def _label_components(
    docs: DataFrame, sets: DataFrame, chosen_path: ChosenPath
) -> DataFrame:
    """Return ``set_id`` and ``label`` (its component's minimum ``set_id``) for sets with an edge."""
    labels = sets.selectExpr("set_id", "set_id AS label").limit(0)
    block_fraction = f"least(1D, greatest(1 / {chosen_path.block_sets}, n_shingles / {chosen_path.block_shingles}))"
    sets = sets.select(
        "set_id",
        "fingerprint",
        "first_doc",
        "tokens",
        *to_named_columns(weight=block_fraction),
    )
    active_sets = sets.select(
        "*", lit(chosen_path.roots).alias("nodes"), *to_named_columns(label="set_id")
    )
    for is_last_pass in (False, False, True):
        members = (
            _explode_current_nodes(active_sets)
            if is_last_pass
            else _explode_child_nodes(active_sets, chosen_path)
        )
        nodes, metrics = materialize_with_metrics(
            _find_unresolved_nodes(members), most_blocks="nvl(max(rest_blocks), 0)"
        )
        if not metrics["most_blocks"]:
            break
        members = scratch_table(
            lookup_join(members.drop("weight"), nodes, ["node"], "inner")
        )
        edges = _verify_candidates(
            docs,
            _build_candidate_lists(members, sets, chosen_path, is_last_pass),
            chosen_path,
        )
        components = connected_components(edges.union(labels))
        labels = scratch_table(
            components.selectExpr("node AS set_id", "component AS label")
        )
        if is_last_pass or metrics["most_blocks"] == 1:
            break
        remaining = members.filter("rest_blocks > 1 AND label != core").groupBy(
            "set_id"
        )
        active_sets = (
            sets.join(
                remaining.agg(*to_named_columns(nodes="collect_list(node)")), "set_id"
            )
            .join(labels, "set_id", "left")
            .withColumn("label", coalesce("label", "set_id"))
        )
        active_sets = scratch_table(active_sets)
    return labels


def _explode_current_nodes(active_sets: DataFrame) -> DataFrame:
    """Explode each set's ``nodes`` into one row per ``node``."""
    return active_sets.selectExpr("set_id", "label", "weight", "explode(nodes) AS node")


def _explode_child_nodes(active_sets: DataFrame, chosen_path: ChosenPath) -> DataFrame:
    """Return one row per ``node`` that a set reaches by branching from its current ``nodes``."""

    def expand_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = batch["nodes"].flatten().to_numpy().view(np.uint64)
            set_indices = batch["nodes"].value_parent_indices().to_numpy()
            nodes, row_indices = chosen_path.branch(
                parents, set_indices, _token_matrix(batch["tokens"], chosen_path)
            )
            members = batch.select(["set_id", "label", "weight"]).take(row_indices)
            yield members.append_column("node", pa.array(nodes.view(np.int64)))

    projected = active_sets.select("set_id", "label", "weight", "nodes", "tokens")
    return projected.mapInArrow(
        expand_nodes, "set_id bigint, label bigint, weight double, node bigint"
    )


def _find_unresolved_nodes(members: DataFrame) -> DataFrame:
    """Return the ``core`` label and core/non-core block counts of nodes with multiple labels."""
    by_label = members.groupBy("node", "label").agg(
        *to_named_columns(weight="sum(weight)")
    )
    agg_cols = to_named_columns(
        core="max_by(label, weight)", most="max(weight)", total="sum(weight)"
    )
    return (
        by_label.groupBy("node")
        .agg(*agg_cols, *to_named_columns(n_labels="count(*)"))
        .filter("n_labels > 1")
        .select(
            "node",
            "core",
            *to_named_columns(
                core_blocks="ceil(most)", rest_blocks="ceil(total - most)"
            ),
        )
    )


def _replicate_to_block_pairs(members: DataFrame, exhaustive: bool) -> DataFrame:
    """Replicate each member to every (``rest_block``, ``other_block``) pair it is compared in.

    Within a node, each non-core block is paired with every core block. If ``exhaustive`` is set,
    non-core blocks are also paired with each other.
    """
    # Round block counts up to powers of two so similarly sized nodes partition their sets alike.
    n_rest, n_core = (
        f"bigint(pow(2, ceil(log2({side}_blocks))))" for side in ("rest", "core")
    )
    bucket = f"pmod(xxhash64(set_id), IF(label = core, {n_core}, {n_rest}))"
    # Core blocks are numbered from 0 up, and non-core blocks from -1 down.
    first_block = f"IF(label = core OR {exhaustive}, -{n_rest}, 0L)"
    paired_block = (
        f"explode(sequence({first_block}, IF(label = core, -1L, {n_core} - 1)))"
    )
    return (
        members.select(
            "*",
            *to_named_columns(
                own=f"IF(label = core, {bucket}, -1 - {bucket})", met=paired_block
            ),
        )
        .filter("own != met")
        .select(
            "*",
            *to_named_columns(
                rest_block="-1 - least(own, met)", other_block="greatest(own, met)"
            ),
        )
    )


def _build_candidate_lists(
    members: DataFrame, sets: DataFrame, chosen_path: ChosenPath, exhaustive: bool
) -> DataFrame:
    """Group sets with enough matching minwise tokens into candidate lists of bounded size.

    The trees produce many nearly identical groups. Each list is keyed by the two smallest hashes
    (``lot``) among its sets, which merges heavily overlapping groups and rarely any others. Each
    full set is therefore shuffled only a few times, and lists stay close to the block size.
    """
    fields = ["set_id", "label", "fingerprint", "first_doc"]

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_sets = pa.RecordBatch.from_struct_array(batch["sets"].flatten())
            tokens = _token_matrix(flat_sets["tokens"], chosen_path)
            labels = flat_sets["label"].to_numpy()
            hashes = flat_sets["lot"].to_numpy()
            offsets = batch["sets"].offsets.to_numpy()
            row_indices, list_ids = [], []
            for start, end in zip(offsets, offsets[1:]):
                for group in chosen_path.plausible_groups(
                    tokens[start:end], labels[start:end]
                ):
                    row_indices += [start + i for i in group]
                    min_hash, second_hash = np.sort(hashes[start:end][group])[:2]
                    list_ids += [min_hash ^ second_hash] * len(group)
            candidates = flat_sets.select(fields).take(
                pa.array(row_indices, pa.int64())
            )
            yield candidates.append_column("shortlist", pa.array(list_ids, pa.int64()))

    hash_expr = "xxhash64(fingerprint, rest_block, other_block)"
    return (
        _replicate_to_block_pairs(members.join(sets, "set_id"), exhaustive)
        .groupBy("node", "rest_block", "other_block")
        .agg(
            *to_named_columns(
                sets=f"collect_list(struct({', '.join(fields)}, tokens, {hash_expr} AS lot))"
            )
        )
        .select("sets")
        .mapInArrow(
            find_candidates,
            "set_id bigint, label bigint, fingerprint binary, first_doc bigint, shortlist bigint",
        )
        .distinct()
    )


def _verify_candidates(
    docs: DataFrame, candidates: DataFrame, chosen_path: ChosenPath
) -> DataFrame:
    """Return verified edges within each candidate list, recomputing shingles only for candidates."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        rows = [(_fingerprint(s), s.tobytes()) for s in chosen_path.shingle_sets(texts)]
        return pa.StructArray.from_arrays(list(zip(*rows)), ["fingerprint", "shingles"])

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat_sets = pa.RecordBatch.from_struct_array(batch["sets"].flatten())
            sets = [
                np.frombuffer(value.as_buffer(), np.uint64)
                for value in flat_sets["shingles"]
            ]
            labels, offsets = (
                flat_sets["label"].to_numpy(),
                batch["sets"].offsets.to_numpy(),
            )
            pairs = [
                (start + left, start + right)
                for start, end in zip(offsets, offsets[1:])
                for left, right in chosen_path.links(sets[start:end], labels[start:end])
            ]
            edges = flat_sets["set_id"].to_numpy()[np.array(pairs, int).reshape(-1, 2)]
            yield pa.record_batch({"set_id": edges[:, 0], "label": edges[:, 1]})

    candidates = scratch_table(candidates)
    candidate_docs = BloomFilter(candidates, "first_doc").sift(
        docs.select("doc_id", "text"), "doc_id"
    )
    shingles_col = apply_to_text(
        compute_shingles, "fingerprint binary, shingles binary"
    )
    shingled = candidate_docs.select(shingles_col.alias("set"))
    return (
        candidates.join(
            shingled.select("set.*").distinct().hint("merge"), "fingerprint", "left"
        )
        .groupBy("shortlist")
        .agg(*to_named_columns(sets="collect_list(struct(set_id, label, shingles))"))
        .select("sets")
        .mapInArrow(find_edges, "set_id bigint, label bigint")
    )


def _fingerprint(shingles: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(shingles)


def _token_matrix(tokens: pa.Array, chosen_path: ChosenPath) -> np.ndarray:
    return np.frombuffer(b"".join(to_list(tokens)), "<u2").reshape(
        -1, chosen_path.n_tokens
    )
