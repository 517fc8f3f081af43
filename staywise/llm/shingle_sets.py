"""Build each document's word shingle set, compressed without losing anything a similarity join needs.

A shingle unique to one document cannot appear in any intersection, so it only counts towards the set size.
Shingles that occur in exactly the same documents are merged into one token, weighted by the number of shingles.
The size of an intersection is then the total weight of the common tokens, and most documents have few or no tokens.

Tokens are computed with one scan and two shuffles. Each block of documents emits one posting per distinct shingle
to that shingle's slot (hash partition), with the ID of the block-local group of documents that contain it. The
slot receives every group containing the shingle and sends a token back to their blocks. Even a shingle found in a
third of the corpus therefore costs one posting per block, and neither block nor slot size grows with the corpus.
"""

from __future__ import annotations

import functools
import itertools
import math
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import (
    group_offsets,
    group_sums,
    hash_sequences,
    hash_windows,
    mix_hash,
    group_indices,
    to_binary_array,
    concat_ranges,
    find_runs,
    to_list_array,
    unpack,
)
from staywise.llm.columns import document_key
from staywise.llm.texts import TextBlock, iter_batch_slices, limit_arrow_batch_size
from staywise.session import get_shuffle_partitions

LOWERCASE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)
BLOCKS_PER_SLOT = 4
# Fields of postings (block to slot) and replies (slot to block). Each field is stored as one packed array.
POSTING_DTYPES = {"hashes": np.uint64, "groups": np.int32, "n_holders": np.int32}
REPLY_DTYPES = POSTING_DTYPES | {"weights": np.int32}


def build_shingle_sets(docs: DataFrame, width: int, slot_bytes: int) -> DataFrame:
    """Return each row's `document` key, shingle set `size`, shared `tokens` (rarest first) and their `weights`.

    Each task counts the shingles of about `slot_bytes` of text at a time.
    """
    limit_arrow_batch_size(docs)
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_slots = n_partitions * max(math.ceil(text_bytes / slot_bytes / n_partitions), 1)
    # Sort for determinism: a retried task must produce the same blocks as the attempt other tasks have already read.
    texts = docs.select(document_key().alias("document"), "text").sortWithinPartitions(
        "document"
    )
    document_field = f"document {dict(texts.dtypes)['document']}"
    message_schema = f"slot int, block long, {document_field}, size long, {', '.join(f'{name} binary' for name in REPLY_DTYPES)}"
    emit_postings = functools.partial(
        _emit_postings,
        width=width,
        n_slots=n_slots,
        block_bytes=slot_bytes // BLOCKS_PER_SLOT,
    )
    postings = texts.mapInArrow(emit_postings, message_schema).repartitionById(
        n_partitions, "slot"
    )
    replies = postings.groupBy("slot").applyInArrow(
        _build_token_replies, message_schema
    )
    output_schema = (
        f"{document_field}, size long, tokens array<long>, weights array<long>"
    )
    return replies.groupBy("block").applyInArrow(_assemble_sets, output_schema)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle hash, row index) pairs as two arrays, sorted by hash."""
    hashes, rows = [], []
    for batch_slice in iter_batch_slices(texts):
        block = TextBlock(texts[batch_slice], LOWERCASE_TABLE)
        words = block.words()
        word_hashes = block.hashes(words)
        is_short = (words.counts > 0) & (words.counts < width)
        hashes.append(hash_windows(word_hashes, words.counts, width)[0])
        rows.append(
            batch_slice.start + group_indices(np.maximum(words.counts - width + 1, 0))
        )
        hashes.append(
            hash_sequences(
                word_hashes[np.repeat(is_short, words.counts)], words.counts[is_short]
            )
        )
        rows.append(batch_slice.start + np.flatnonzero(is_short))
    hashes = np.concatenate(hashes)
    rows = np.concatenate(rows)
    order = np.argsort(hashes, stable=True)
    distinct_indices = order[find_runs(hashes[order], rows[order])[0]]
    return hashes[distinct_indices], rows[distinct_indices]


def _build_message_batch(
    document_type: pa.DataType, counts: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build a batch of shuffle rows. A row with `document` set carries that document's group IDs back to its block."""
    types = {
        "slot": pa.int32(),
        "block": pa.int64(),
        "document": document_type,
        "size": pa.int64(),
    }
    null_columns = {
        name: pa.nulls(len(counts), dtype)
        for name, dtype in (types | dict.fromkeys(REPLY_DTYPES, pa.binary())).items()
    }
    packed_columns = {
        name: to_binary_array(columns[name].astype(dtype), counts)
        for name, dtype in REPLY_DTYPES.items()
        if name in columns
    }
    return pa.record_batch(null_columns | columns | packed_columns)


def _emit_postings(
    batches: Iterator[pa.RecordBatch], width: int, n_slots: int, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    blocks = (
        batch[rows]
        for batch in batches
        for rows in iter_batch_slices(batch["text"], block_bytes)
    )
    for block_id, block in zip(
        itertools.count(TaskContext.get().partitionId() << 32), blocks
    ):
        build_messages = functools.partial(_build_message_batch, block["document"].type)
        hashes, rows = _hash_shingles(block["text"], width)
        run_starts, doc_freqs = find_runs(hashes)
        # Single-document groups use the row index as their ID. Multi-document groups are numbered after those.
        groups = rows[run_starts]
        is_shared = doc_freqs > 1
        doc_set_hashes = group_sums(
            mix_hash(rows[np.repeat(is_shared, doc_freqs)]), doc_freqs[is_shared]
        )
        groups[is_shared] = (
            len(block) + np.unique(doc_set_hashes, return_inverse=True)[1]
        )

        slots = (hashes[run_starts] % n_slots).astype(np.int64)
        order = np.argsort((slots << 32) | groups)
        starts, counts = find_runs(slots[order])
        postings = {
            "hashes": hashes[run_starts[order]],
            "groups": groups[order],
            "n_holders": doc_freqs[order],
        }
        yield build_messages(
            counts,
            slot=slots[order[starts]].astype(np.int32),
            block=np.full(len(counts), block_id),
            **postings,
        )

        memberships = np.sort((rows << 32) | np.repeat(groups, doc_freqs))
        member_rows, member_groups = np.divmod(
            memberships[find_runs(memberships)[0]], 1 << 32
        )
        yield build_messages(
            np.bincount(member_rows, minlength=len(block)),
            slot=((block_id + np.arange(len(block))) % n_slots).astype(np.int32),
            block=np.full(len(block), block_id),
            document=block["document"],
            size=np.bincount(rows, minlength=len(block)),
            groups=member_groups,
        )


def _build_token_replies(messages: pa.Table) -> pa.Table:
    """Merge this slot's shared shingles into tokens, and emit each group's tokens with their slot-local weights."""
    doc_rows = messages.filter(messages["size"].is_valid())
    postings = messages.filter(messages["size"].is_null())
    (hashes, counts), (groups, _), (local_doc_freqs, _) = (
        unpack(postings[name], dtype) for name, dtype in POSTING_DTYPES.items()
    )
    order = np.argsort(hashes)
    n_postings = find_runs(hashes[order])[1]
    doc_freqs = group_sums(local_doc_freqs[order], n_postings)
    is_shared = doc_freqs > 1
    order = order[np.repeat(is_shared, n_postings)]
    n_postings = n_postings[is_shared]
    doc_freqs = doc_freqs[is_shared]
    block_ids = postings["block"].to_numpy()[
        np.searchsorted(np.cumsum(counts), order, side="right")
    ]
    groups = groups[order]

    doc_set_hashes = group_sums(
        mix_hash(mix_hash(block_ids) + groups.astype(np.uint64)), n_postings
    )
    tokens, first_indices, weights = np.unique(
        doc_set_hashes, return_index=True, return_counts=True
    )
    posting_indices = concat_ranges(
        group_offsets(n_postings)[first_indices], n_postings[first_indices]
    )
    token_indices = group_indices(n_postings[first_indices])
    block_order = np.argsort(block_ids[posting_indices], stable=True)
    posting_indices = posting_indices[block_order]
    token_indices = token_indices[block_order]
    starts, counts = find_runs(block_ids[posting_indices])
    replies = _build_message_batch(
        messages["document"].type,
        counts,
        block=block_ids[posting_indices[starts]],
        hashes=tokens[token_indices],
        groups=groups[posting_indices],
        n_holders=np.minimum(
            doc_freqs[first_indices], np.iinfo(REPLY_DTYPES["n_holders"]).max
        )[token_indices],
        weights=weights[token_indices],
    )
    return pa.concat_tables([doc_rows, pa.table(replies)])


def _assemble_sets(messages: pa.Table) -> pa.Table:
    """Build the token set of each document in a block from the tokens of its groups."""
    doc_rows = messages.filter(messages["size"].is_valid())
    replies = messages.filter(messages["size"].is_null())
    tokens, groups, doc_freqs, weights = (
        unpack(replies[name], dtype)[0] for name, dtype in REPLY_DTYPES.items()
    )
    order = np.lexsort((tokens, groups))
    starts, n_replies = find_runs(tokens[order])
    weights = group_sums(weights[order], n_replies)
    tokens, groups, doc_freqs = (
        values[order[starts]] for values in (tokens, groups, doc_freqs)
    )

    memberships, n_memberships = unpack(doc_rows["groups"], REPLY_DTYPES["groups"])
    group_starts, group_ends = (
        np.searchsorted(groups, memberships, side) for side in ("left", "right")
    )
    token_indices = concat_ranges(group_starts, group_ends - group_starts)
    n_tokens = group_sums(group_ends - group_starts, n_memberships)
    token_indices = token_indices[
        np.lexsort(
            (tokens[token_indices], doc_freqs[token_indices], group_indices(n_tokens))
        )
    ]
    list_columns = {
        "tokens": to_list_array(tokens[token_indices].view(np.int64), n_tokens),
        "weights": to_list_array(weights[token_indices], n_tokens),
    }
    return pa.table(
        {"document": doc_rows["document"], "size": doc_rows["size"]} | list_columns
    )
