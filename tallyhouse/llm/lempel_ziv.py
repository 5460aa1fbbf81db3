"""Deduplicate passages across documents using relative Lempel-Ziv parsing (Kuruppu et al. 2010).

Each document is greedily factorised into copies of reference text, and the long factors are its duplicate spans.
The reference consists of all documents with a smaller id, across all blocks. Sending every block to every other
would be quadratic, so only excerpts that can yield a long factor are shuffled:

1. Each block indexes its word windows by fingerprint and adds them to a global index.
2. The blocks containing a window are sorted by their earliest document with it, and each sends the window to its
   successor. However common a passage is, no block sends or receives it more than once.
3. Each block indexes its local and received text as one reference, and factorises its documents against it.

Factors are verified word by word, so a fingerprint collision never causes text to be removed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm import parcels
from tallyhouse.llm.arrays import (
    to_fingerprints,
    merge_spans,
    concat_ranges,
    find_runs,
    hash_windows,
)
from tallyhouse.llm.blocks import BLOCK_BYTES, DocumentBlocks
from tallyhouse.llm.texts import SPANS_TYPE, TextBuffer, WordIndex, merge_spans_by_text


class ReferenceIndex:
    """Texts sorted by ``doc_id``, with an index from each word window to its earliest occurrence."""

    def __init__(self, rows: pa.Table, window: int):
        self.rows = rows.sort_by("doc_id")
        self.window = window
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()
        self.texts = TextBuffer(self.rows["text"])
        self.words = WordIndex(self.texts)
        n_words = np.diff(self.words.offsets)
        self.owners = np.repeat(np.arange(len(n_words), dtype=np.int32), n_words)

        has_doc_id = self.rows["doc_id"].is_valid().to_numpy()
        starts = concat_ranges(
            self.words.offsets[:-1], np.maximum(n_words - window + 1, 0) * has_doc_id
        )
        keys = to_fingerprints(
            hash_windows(self.words.vocabulary_hashes()[self.words.ids], window)[starts]
        )
        sort_order = np.argsort(keys)
        run_starts, self._frequencies = find_runs(keys[sort_order])
        self._occurrences = starts[sort_order]
        self.keys, self.earliest = keys[sort_order[run_starts]], np.minimum.reduceat(
            self._occurrences, run_starts
        )

    def factors(self, text_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the word ranges of long factors copied from earlier texts, for the texts selected by ``text_mask``.

        A factor starts at the first window that is indexed under a smaller id and extends for as long as the words
        match. Parsing then resumes with the windows that overlap its end; otherwise a passage that starts inside
        one factor and ends in the next would be split into two short matches.
        """
        sources = np.repeat(self.earliest, self._frequencies)
        is_repeat = self._occurrences != sources
        candidates = self._occurrences[is_repeat]
        sources = sources[is_repeat]
        is_eligible = text_mask[self.owners[candidates]] & (
            self.doc_ids[self.owners[sources]] < self.doc_ids[self.owners[candidates]]
        )
        sort_order = np.argsort(candidates[is_eligible])
        candidates = candidates[is_eligible][sort_order]
        sources = sources[is_eligible][sort_order]

        spans, i = [], 0
        while i < len(candidates):
            start = candidates[i]
            length = self._words_in_common(candidates[i], sources[i])
            if length >= self.window:
                spans.append((start, start + length))
            i = candidates.searchsorted(start + max(length - self.window + 1, 1))
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        return starts, ends

    def excerpts(self, window_starts: np.ndarray, receivers: np.ndarray) -> pa.Table:
        """Extract the text of each receiving block's windows, merging overlapping windows into one excerpt."""
        stride = len(self.owners) + 1
        starts, ends = merge_spans(
            receivers * stride + window_starts,
            receivers * stride + window_starts + self.window,
        )
        first_words = starts % stride
        last_words = ends % stride - 1
        text = self.texts.slices(
            self.words.starts[first_words], self.words.ends[last_words]
        ).cast(pa.string())
        return pa.table(
            {
                "receiver": starts // stride,
                "doc_id": self.doc_ids[self.owners[first_words]],
                "text": text,
            }
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the texts with the given word ranges and their trailing whitespace removed."""
        starts, ends = merge_spans(starts, ends)
        next_word_starts = np.append(self.words.starts, len(self.texts.data))[ends]
        byte_ends = np.minimum(
            next_word_starts, self.texts.offsets[self.owners[starts] + 1]
        )
        return self.texts.without(self.words.starts[starts], byte_ends).cast(
            pa.string()
        )

    def _words_in_common(self, left_start: int, right_start: int) -> int:
        ids, ends = self.words.ids, self.words.offsets[1:]
        max_length = min(
            ends[self.owners[left_start]] - left_start,
            ends[self.owners[right_start]] - right_start,
        )
        length = 0
        while length < max_length:
            chunk_end = min(4 * length + 128, max_length)
            mismatches = (
                ids[left_start + length : left_start + chunk_end]
                != ids[right_start + length : right_start + chunk_end]
            )
            if mismatches.any():
                return length + mismatches.argmax()
            length = chunk_end
        return max_length


def remove_earlier_passages(
    documents: DataFrame, *, window: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared verbatim. Matching uses the original input, so the earliest
    document keeps a passage, including its own repeats. Words are removed from ``text`` with their trailing whitespace.
    Adds ``n_words``, the count before removal, and ``removed_spans``, the maximal half-open ranges of removed words.

    A null text stays null and, like an empty one, has zero words. Rows with equal ids are not deduplicated against
    each other. A row with a null id is excluded from matching and left unchanged. Each task holds ``block_bytes`` of
    text, or one longer document, in memory at a time; this setting does not affect the result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    blocks = DocumentBlocks(documents, block_bytes)
    n_blocks = blocks.count
    key_range = blocks.key_range

    def index_windows(block: pa.Table) -> pa.Table:
        index = ReferenceIndex(block, window)
        # The block id is doc_id modulo n_blocks, so the quotient is enough to reconstruct the doc_id.
        quotients = index.doc_ids[index.owners[index.earliest]] // n_blocks
        return parcels.scatter(
            block["block"][0].as_py(), index.keys, key_range, quotient=quotients
        )

    def assign_receivers(entries: pa.Table) -> pa.Table:
        block_ids = parcels.unpack_senders(entries)
        keys = parcels.unpack_keys(entries, key_range)
        doc_ids = parcels.unpack_column(entries, "quotient") * n_blocks + block_ids
        predecessors, successors = _find_successor_pairs(keys, doc_ids)
        encoded_receivers = np.zeros(len(keys), np.int64)
        encoded_receivers[predecessors] = block_ids[successors] + 1
        return parcels.build_responses(entries, borrower=encoded_receivers)

    def extract_excerpts(block: pa.Table, responses: pa.Table) -> pa.Table:
        index = ReferenceIndex(block, window)
        receivers = parcels.unpack_column(responses.sort_by("sender"), "borrower") - 1
        return index.excerpts(index.earliest[receivers >= 0], receivers[receivers >= 0])

    def deduplicate_block(block: pa.Table, received_excerpts: pa.Table) -> pa.Table:
        reference = ReferenceIndex(
            pa.concat_tables([block, received_excerpts], promote_options="permissive"),
            window,
        )
        is_local = reference.rows["block"].is_valid().to_numpy()
        starts, ends = reference.factors(is_local)
        result = {
            "rest": reference.rows["rest"],
            "text": reference.without(starts, ends),
            "n_words": np.diff(reference.words.offsets),
            "removed_spans": merge_spans_by_text(starts, ends, reference.words.offsets),
        }
        return pa.table(result).filter(is_local)

    global_index = blocks.each(index_windows, parcels.schema("key", "quotient"))
    assignments = global_index.groupBy("receiver").applyInArrow(
        assign_receivers, parcels.schema("borrower")
    )
    excerpts = blocks.each_with(
        assignments, extract_excerpts, "receiver BIGINT, doc_id BIGINT, text STRING"
    )
    return blocks.rewrite(
        excerpts,
        deduplicate_block,
        f"text STRING, n_words BIGINT, removed_spans {SPANS_TYPE}",
    )


def _find_successor_pairs(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (predecessor, successor) indices of entries that share a key and are consecutive in id order."""
    sort_order = np.argsort(keys)
    _, run_lengths = find_runs(keys[sort_order])
    duplicate_indices = sort_order[np.repeat(run_lengths > 1, run_lengths)]
    sorted_indices = duplicate_indices[
        np.lexsort((doc_ids[duplicate_indices], keys[duplicate_indices]))
    ]
    has_successor = keys[sorted_indices[:-1]] == keys[sorted_indices[1:]]
    return sorted_indices[:-1][has_successor], sorted_indices[1:][has_successor]
