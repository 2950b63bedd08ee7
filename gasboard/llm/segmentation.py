"""Sample distinct SentencePiece segmentations of texts, and decode piece ids back to text.

Uses the Gumbel-top-k trick: after adding Gumbel noise to each segmentation's log-probability, the
top ``k`` form a sample without replacement. A* search finds them without enumerating the rest.
Each search branch is a prefix, keyed by the maximum perturbed log-probability in its subtree. That
key is itself Gumbel-distributed, located at the prefix's log-probability. The lattice gives this
probability exactly, so the search never backtracks: it pops the best branch, samples edges down to
its best leaf, and pushes the alternative edges onto the agenda (a priority queue).

See Maddison, Tarlow and Minka, "A* sampling", NeurIPS 2014, and Kool, van Hoof and Welling,
"Stochastic beams and where to find them", ICML 2019.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gasboard.llm.arrays import (
    from_list_array,
    mix64,
    sizes_to_offsets,
    places,
    concat_ranges,
    reduce_rows,
    to_list_array,
)
from gasboard.llm.pieces import WORD_END, PieceModel
from gasboard.llm.stages import broadcast_with_classes
from gasboard.llm.texts import (
    split_bytes,
    select_id_and_text,
    slice_text_batches,
    utf8_bytes,
)

# Costs are negative log-probabilities, summed as fixed-point integers so that a text's result
# does not depend on the preceding texts in its batch.
_COST_UNIT = 2.0**-32

# Once a sampled path reaches this cost, all deeper branches have a combined probability below
# 2 ** -52, the resolution of the random number generator.
_PRUNING_COST = round(37 / _COST_UNIT)

# A branch follows the path of sample ``parent`` up to ``position``, then takes ``edge``.
_BRANCH_DTYPE = np.dtype(
    [
        ("text", "i8"),
        ("key", "f8"),
        ("parent", "i8"),
        ("position", "i8"),
        ("edge", "i8"),
    ]
)
_NO_EDGE = -1


def _uniform(counters: np.ndarray) -> np.ndarray:
    """Hash each counter to a uniform random number in the open interval (0, 1)."""
    return ((mix64(counters.view(np.uint64)) >> 12).view(np.int64) + 0.5) * 2.0**-52


def _gumbel(counters: np.ndarray) -> np.ndarray:
    return -np.log(-np.log(_uniform(counters)))


def _top_n_indices(values: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the ``n`` largest values in each row."""
    masked = values.copy()
    for _ in range(n):
        masked[
            masked
            == np.repeat(reduce_rows(np.maximum, masked, offsets), np.diff(offsets))
        ] = -np.inf
    return np.flatnonzero(masked != values)


class _BatchSearch:
    """Vectorized A* search over a batch of texts. Positions are byte offsets into the batch."""

    def __init__(self, model: PieceModel, texts: list[str], seeds: np.ndarray):
        data, self._offsets = utf8_bytes(model.normalize(texts))
        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[self._offsets] = True
        self._word_starts = np.flatnonzero(is_boundary)
        words = split_bytes(data, self._word_starts).dictionary_encode()
        vocab_bytes, first_nodes = utf8_bytes(words.dictionary)
        self._word_nodes = first_nodes[words.indices.to_numpy()]

        self._lattice = lattice = model.lattice(vocab_bytes, first_nodes)
        self._costs = np.rint(lattice.log_prob / -_COST_UNIT).astype(np.int64)
        self._chances = np.exp(lattice.log_prob)
        self._chances[lattice.first_edge[1:] - 1] = np.inf
        self._seeds, self._paths = seeds, []
        self.agenda = np.zeros(len(texts), _BRANCH_DTYPE)
        self.agenda["text"], self.agenda["key"] = np.arange(len(texts)), _gumbel(
            self._stream(0)
        )
        self.agenda["position"], self.agenda["edge"] = self._offsets[:-1], _NO_EDGE

    def _stream(self, stream_id: int) -> np.ndarray:
        """Return each text's initial counter for an independent random number stream."""
        return mix64(self._seeds.view(np.uint64) + stream_id).view(np.int64)

    def _walk(
        self, path: np.ndarray, nodes: np.ndarray, positions: np.ndarray, streams
    ) -> None:
        """Sample edges from each node to the end of its word, recording them in ``path``."""
        while len(nodes):
            edges = self._lattice.first_edge[nodes]
            residuals = _uniform(streams + positions) - self._chances[edges]
            pending = np.flatnonzero(residuals > 0)
            residuals = residuals[pending]
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                residuals -= self._chances[next_edges]
                still_pending = np.flatnonzero(residuals > 0)
                pending = pending[still_pending]
                residuals = residuals[still_pending]
            path[positions] = edges
            nodes = self._lattice.target[edges]
            active = np.flatnonzero(nodes != WORD_END)
            positions = positions[active] + self._lattice.n_bytes[edges[active]]
            nodes, streams = nodes[active], streams[active]

    def _dive(self, branches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sample a suffix per branch. Return the edge at each position and each suffix's start."""
        path = np.full(self._offsets[-1], _NO_EDGE, np.int32)
        starts = self._offsets[branches["text"]]
        suffix_starts = branches["position"].copy()
        for parent, parent_path in enumerate(self._paths):
            prefix = concat_ranges(
                starts, (suffix_starts - starts) * (branches["parent"] == parent)
            )
            path[prefix] = parent_path[prefix]
        streams = self._stream(2 * len(self._paths) + 1)[branches["text"]] - starts
        if self._paths:
            path[suffix_starts] = branches["edge"]
            suffix_starts += self._lattice.n_bytes[branches["edge"]]
            nodes = self._lattice.target[branches["edge"]]
            is_mid_word = nodes != WORD_END
            self._walk(
                path,
                nodes[is_mid_word],
                suffix_starts[is_mid_word],
                streams[is_mid_word],
            )
        first_words = np.searchsorted(self._word_starts, suffix_starts)
        n_words = (
            np.searchsorted(self._word_starts, self._offsets[branches["text"] + 1])
            - first_words
        )
        word_indices = concat_ranges(first_words, n_words)
        streams = np.repeat(streams, n_words)
        self._walk(
            path,
            self._word_nodes[word_indices],
            self._word_starts[word_indices],
            streams,
        )
        return path, suffix_starts

    def next_samples(
        self, n_remaining: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sample the next segmentation of every text that still has one.

        Return the text indices, piece ids, offsets and log-probabilities. The agenda retains
        enough branches for ``n_remaining`` more reads of each text's best branch.
        """
        lattice = self._lattice
        is_best = places(self.agenda["text"]) == 0
        best = self.agenda[is_best]
        path, suffix_starts = self._dive(best)
        positions = np.flatnonzero(path != _NO_EDGE)
        edges = path[positions]
        cum_costs = sizes_to_offsets(self._costs[edges])
        starts = self._offsets[best["text"]]
        offsets = np.append(np.searchsorted(positions, starts), len(edges))

        first_steps = np.searchsorted(positions, suffix_starts)
        last_steps = np.searchsorted(cum_costs, cum_costs[first_steps] + _PRUNING_COST)
        n_steps = np.minimum(last_steps, offsets[1:]) - first_steps
        steps = concat_ranges(first_steps, n_steps)
        path_ids = np.repeat(np.arange(len(best)), n_steps)
        nodes = lattice.source[edges[steps]]
        n_alt_edges = lattice.first_edge[nodes + 1] - lattice.first_edge[nodes] - 1
        steps = np.repeat(steps, n_alt_edges)
        path_ids = np.repeat(path_ids, n_alt_edges)
        alt_edges = concat_ranges(lattice.first_edge[nodes], n_alt_edges)
        alt_edges += alt_edges >= edges[steps]

        log_mass = (
            cum_costs[offsets[path_ids]] - cum_costs[steps] - self._costs[alt_edges]
        ) * _COST_UNIT
        alt_offsets = np.searchsorted(path_ids, np.arange(len(best) + 1))
        streams = self._stream(2 * len(self._paths) + 2)[best["text"]]
        keys = log_mass + _gumbel(concat_ranges(streams, np.diff(alt_offsets)))
        top_indices = _top_n_indices(keys, alt_offsets, n_remaining)
        branches = best[path_ids[top_indices]]
        branches["parent"], branches["edge"] = len(self._paths), alt_edges[top_indices]
        branches["position"] = positions[steps[top_indices]]
        # Truncate the Gumbel keys at the parent's key, the maximum attained by the sampled path.
        branches["key"] = -np.logaddexp(-branches["key"], -keys[top_indices])
        agenda = np.append(self.agenda[~is_best], branches)
        self.agenda = agenda[np.lexsort((-agenda["key"], agenda["text"]))]
        self._paths.append(path)
        return (
            best["text"],
            lattice.piece[edges],
            offsets,
            np.diff(-cum_costs[offsets]) * _COST_UNIT,
        )


def sample_batch(
    model: PieceModel, texts: list[str], seeds: np.ndarray, n_samples: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """For each sample number, yield the indices of the sampled texts and the output columns."""
    search = _BatchSearch(model, texts, seeds)
    samples = [
        search.next_samples(n_remaining) for n_remaining in range(n_samples, 0, -1)
    ]
    thresholds = np.full(len(texts), -np.inf)
    np.maximum.at(thresholds, search.agenda["text"], search.agenda["key"])
    for sample_no, (rows, ids, offsets, log_probs) in enumerate(samples):
        ids, offsets = model.merge_unknown(ids, offsets)
        margins = log_probs - thresholds[rows]
        inclusion_probs = -np.expm1(-np.exp(np.clip(margins, -40, 40)))
        decoded = zip(rows.tolist(), model.decode(ids, offsets))
        columns = {
            "sample_no": np.full(len(rows), sample_no, np.int32),
            "ids": to_list_array(ids, offsets),
            "log_prob": log_probs,
            "log_inclusion": np.minimum(np.log(inclusion_probs), margins),
            "round_trip": np.array([text == texts[row] for row, text in decoded], bool),
        }
        yield rows, columns


def sample_segmentations(
    docs: DataFrame,
    model_path: str,
    n_samples: int,
    sharpness: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Sample ``n_samples`` distinct segmentations per row, or all of them if there are fewer.

    The output columns are ``doc_id``, ``sample_no``, the piece ``ids``, ``log_prob``,
    ``log_inclusion`` and ``round_trip``. ``log_prob`` is normalized over all segmentations of the
    text, and a lower ``sharpness`` flattens that distribution. ``log_inclusion`` is the log
    inclusion probability: weighting by ``exp(log_prob - log_inclusion)`` gives unbiased sums.
    ``round_trip`` is true if the ids decode to exactly the original text, which can only fail
    because of the model's normalization or a missing piece.

    Sampling is seeded only by ``doc_id`` and ``seed``, so it is deterministic across reruns, task
    retries and duplicate rows. A null id is a valid seed. A null or empty text has one empty
    segmentation, and an empty input returns no rows.
    """
    model = broadcast_with_classes(PieceModel(model_path, sharpness))

    def sample_partition(batches):
        for batch in slice_text_batches(batches):
            texts = batch["text"].to_pylist()
            seeds = batch["seed"].to_numpy()
            for rows, columns in sample_batch(model.value, texts, seeds, n_samples):
                yield pa.record_batch({"doc_id": batch["doc_id"].take(rows), **columns})

    score_fields = "log_prob double, log_inclusion double, round_trip boolean"
    seeded_df = select_id_and_text(docs).withColumn(
        "seed", F.xxhash64(F.lit(seed), "doc_id")
    )
    return seeded_df.mapInArrow(
        sample_partition, f"doc_id long, sample_no int, ids array<int>, {score_fields}"
    )


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Decode an array of piece ids to text.

    A null or empty array decodes to an empty string. Null and out-of-vocabulary ids map to the
    unknown piece, and invalid UTF-8 bytes become replacement characters.
    """
    model = broadcast_with_classes(PieceModel(model_path))

    @F.arrow_udf("string")
    def decode(id_lists):
        return pa.array(model.value.decode(*from_list_array(id_lists)), pa.string())

    filled_ids = F.transform(ids, lambda piece_id: F.coalesce(piece_id, F.lit(-1)))
    return decode(F.coalesce(filled_ids, F.array()))
