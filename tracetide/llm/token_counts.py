"""Exact token counts, updated incrementally after edits without re-encoding the whole document.

Each document has a segment tree. A leaf is a short run of whole pre-tokens, so the leaf token counts sum to the
document's count, and every node stores the character and token counts of its subtree. An edit locates the affected
leaves by character count. Only those leaves are re-encoded, and the changes are propagated up to the root.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tracetide.llm.arrays import (
    lengths_to_offsets,
    flatten_string_array,
    offsets_to_parent_indices,
    find_run_offsets,
)
from tracetide.llm.batches import (
    apply_text_udf,
    shared,
    temp_column_name,
    with_struct_fields,
)
from tracetide.llm.encoding import CachingEncoder

TREE_TYPE = "struct<chars: array<int>, tokens: array<int>, stamp: long>"
EDITS_TYPE = "array<struct<position: long, n_deleted: long, inserted: string>>"

Leaf = tuple[int, int]


def count_tokens(
    documents: DataFrame, tokenizer_path: str, leaf_bytes: int = 128
) -> DataFrame:
    """Add ``n_tokens`` for each text, and a ``token_tree`` to store with it for later :func:`apply_edits` calls."""
    counts_struct = _token_count_column(
        documents, tokenizer_path, lit(None), lit(None), leaf_bytes
    )
    return with_struct_fields(documents, counts_struct, "n_tokens", "token_tree")


def apply_edits(
    documents: DataFrame,
    tokenizer_path: str,
    edits: Column,
    tree: Column | None = None,
    leaf_bytes: int = 128,
) -> DataFrame:
    """Edit each ``text`` and add the new ``n_tokens`` and ``token_tree``, plus ``n_tokens_before`` and ``n_reencoded``.

    ``edits`` is a column of type :data:`EDITS_TYPE`. Edits are applied in order: each replaces ``n_deleted``
    characters with ``inserted`` at ``position``, a 0-based character offset into the text after the preceding edits.
    Ranges are clipped to the text. A null array, edit or position is a no-op, a null ``n_deleted`` is treated as 0,
    and a null ``inserted`` as empty. An unedited null text stays null. ``n_reencoded`` is the number of characters
    re-encoded because of the edits.

    ``tree`` is the ``token_tree`` from a previous call. Its ``stamp`` is a checksum of the text and the tokenizer
    file. If the tree is omitted, null, or for a different text or tokenizer, it is built first. No shuffle is needed.
    """
    temp_col = temp_column_name()
    counts_struct = _token_count_column(
        documents,
        tokenizer_path,
        edits,
        lit(None) if tree is None else tree,
        leaf_bytes,
    )
    result = col(temp_col).withField("text", coalesce(col(temp_col).text, "text"))
    return with_struct_fields(
        documents.withColumn(temp_col, counts_struct), result
    ).drop(temp_col)


@dataclass
class SegmentTree:
    """Character and token sums in heap layout: node 1 is the root, and ``i`` has children ``2i`` and ``2i + 1``."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Build a tree from ``(n_chars, n_tokens)`` leaves, padded with empty leaves to a power of two."""
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        heaps = [
            [0] * width + list(column)
            for column in zip(*leaves, *[(0, 0)] * (width - len(leaves)))
        ]
        for heap in heaps:
            for node in range(width - 1, 0, -1):
                heap[node] = heap[2 * node] + heap[2 * node + 1]
        return cls(*heaps)

    def leaf_at(self, position: int) -> int:
        """Return the leaf containing the character at ``position``, or the nearest leaf if it is out of range."""
        node = 1
        position = min(max(position, 0), self.chars[1] - 1)
        width = len(self.chars) // 2
        while node < width:
            node *= 2
            if position >= self.chars[node]:
                position -= self.chars[node]
                node += 1
        return node

    def span_of(self, leaf: int) -> slice:
        """Return the character range that a leaf covers in the text."""
        start, node = 0, leaf
        while node > 1:
            start += self.chars[node - 1] if node % 2 else 0
            node //= 2
        return slice(start, start + self.chars[leaf])

    def splice(self, start: int, stop: int, n_inserted: int) -> int:
        """Merge the leaves affected by an edit into the first one, reset its token count, and return it.

        The range includes one extra character on each side, since the edit may join it to a new pre-token. The
        merged leaf's boundaries then fall between unchanged characters, so they remain valid split points.
        """
        first = self.leaf_at(start - 1)
        last = self.leaf_at(stop)
        n_chars = sum(self.chars[first : last + 1]) - (stop - start) + n_inserted
        for leaf in range(first, last + 1):
            self._put(leaf, n_chars if leaf == first else 0, 0)
        return first

    def refill(self, leaf: int, new_leaves: Sequence[Leaf]) -> None:
        """Distribute the re-encoded parts of a merged leaf across that leaf and the empty leaves after it.

        If there are more than twice as many parts as slots, the tree is rebuilt from leaf counts without re-encoding.
        """
        n_slots = 1
        while (
            n_slots < len(new_leaves)
            and leaf + n_slots < len(self.chars)
            and not self.chars[leaf + n_slots]
        ):
            n_slots += 1
        if len(new_leaves) <= 2 * n_slots:
            for slot in range(n_slots):
                chunk = new_leaves[
                    slot
                    * len(new_leaves)
                    // n_slots : (slot + 1)
                    * len(new_leaves)
                    // n_slots
                ]
                self._put(leaf + slot, *map(sum, zip(*chunk)))
        else:
            nodes = list(zip(self.chars, self.tokens))
            leaves = [*nodes[len(nodes) // 2 : leaf], *new_leaves, *nodes[leaf + 1 :]]
            rebuilt = self.over([sums for sums in leaves if sums[0]])
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens

    def _put(self, leaf: int, n_chars: int, n_tokens: int) -> None:
        node = leaf
        char_delta = n_chars - self.chars[leaf]
        token_delta = n_tokens - self.tokens[leaf]
        while node and (char_delta or token_delta):
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2


def _token_count_column(
    documents: DataFrame,
    tokenizer_path: str,
    edits: Column,
    tree: Column,
    leaf_bytes: int,
) -> Column:
    if leaf_bytes < 1:
        raise ValueError("leaf_bytes must be positive")
    get_encoder = shared(documents.sparkSession, CachingEncoder(tokenizer_path))
    seed = xxhash.xxh64_intdigest(Path(tokenizer_path).read_bytes())

    def compute_checksum(text: str) -> int:
        return xxhash.xxh64_intdigest(text.encode(), seed) >> 1

    def count_batch(
        texts: pa.StringArray, edit_lists: pa.ListArray, saved_trees: pa.StructArray
    ) -> tuple:
        original_texts = texts.to_pylist()
        trees = [
            _restore_tree(sums, compute_checksum(text))
            for sums, text in zip(saved_trees.to_pylist(), original_texts)
        ]
        missing_rows = np.flatnonzero([tree is None for tree in trees])
        for row, leaves in zip(
            missing_rows,
            _build_leaves(get_encoder(), texts.take(missing_rows), leaf_bytes),
        ):
            trees[row] = SegmentTree.over(leaves)
        n_tokens_before = [tree.tokens[1] for tree in trees]
        edited_texts, dirty_spans = zip(
            *map(_apply_text_edits, original_texts, trees, edit_lists.to_pylist())
        )
        dirty_texts = pa.array(
            [
                text[span]
                for text, spans in zip(edited_texts, dirty_spans)
                for span in spans
            ],
            pa.string(),
        )
        new_leaves = iter(_build_leaves(get_encoder(), dirty_texts, leaf_bytes))
        for tree, spans in zip(trees, dirty_spans):
            for span in spans:
                tree.refill(tree.leaf_at(span.start), next(new_leaves))
        n_reencoded = [
            sum(span.stop - span.start for span in spans) for spans in dirty_spans
        ]
        checksums = [
            compute_checksum(old if new is None else new)
            for old, new in zip(original_texts, edited_texts)
        ]
        tree_structs = [
            vars(tree) | {"stamp": checksum} for tree, checksum in zip(trees, checksums)
        ]
        return (
            edited_texts,
            [tree.tokens[1] for tree in trees],
            tree_structs,
            n_tokens_before,
            n_reencoded,
        )

    schema = f"text string, n_tokens long, token_tree {TREE_TYPE}, n_tokens_before long, n_reencoded long"
    return apply_text_udf(
        count_batch, schema, edits.cast(EDITS_TYPE), tree.cast(TREE_TYPE)
    )


def _restore_tree(sums: dict | None, checksum: int) -> SegmentTree | None:
    is_valid = sums and sums["chars"] and sums["tokens"] and sums["stamp"] == checksum
    return SegmentTree(sums["chars"], sums["tokens"]) if is_valid else None


def _apply_text_edits(
    text: str, tree: SegmentTree, edits: list[dict | None] | None
) -> tuple[str | None, list[slice]]:
    """Return the edited text (None if no edits were applied) and the spans of the leaves that need re-encoding."""
    dirty_leaves = set()
    for edit in edits or []:
        if edit and edit["position"] is not None:
            bounds = (
                edit["position"],
                edit["position"] + max(edit["n_deleted"] or 0, 0),
            )
            start, stop = (min(max(bound, 0), len(text)) for bound in bounds)
            inserted = edit["inserted"] or ""
            dirty_leaves.add(tree.splice(start, stop, len(inserted)))
            text = text[:start] + inserted + text[stop:]
    return text if dirty_leaves else None, [
        tree.span_of(leaf) for leaf in sorted(dirty_leaves) if tree.chars[leaf]
    ]


def _build_leaves(
    encoder: CachingEncoder, texts: pa.StringArray, leaf_bytes: int
) -> list[list[Leaf]]:
    """Split each text into leaves, grouping the pieces that start within the same ``leaf_bytes`` block."""
    if not len(texts):
        return []
    pieces, piece_offsets = encoder.cut(texts)
    text_indices = offsets_to_parent_indices(piece_offsets)
    byte_offsets = flatten_string_array(pieces)[1]
    leaf_offsets = find_run_offsets(
        text_indices,
        (byte_offsets[:-1] - byte_offsets[piece_offsets[text_indices]]) // leaf_bytes,
    )
    piece_lengths = (
        pc.utf8_length(pieces),
        encoder.encode_pieces(pieces).value_lengths(),
    )
    leaves = list(
        zip(
            *[
                np.diff(lengths_to_offsets(lengths.to_numpy())[leaf_offsets]).tolist()
                for lengths in piece_lengths
            ]
        )
    )
    return [
        leaves[start:stop]
        for start, stop in pairwise(
            np.searchsorted(leaf_offsets, piece_offsets).tolist()
        )
    ]
