"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
chunks' squared lengths when attention stays within a document. See Panigrahy, Talwar, Uyeda and
Wieder, "Heuristics for vector bin packing" (2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.dealing import partition_texts
from tillhouse.llm.documents import ship_library, text_or_empty
from tillhouse.llm.tokenizer import Tokenizer

_CHUNK_SCHEMA = (
    "doc_id long, piece int, start long, length long, token_ids binary, "
    "sequence_id long, offset long"
)
# Minimum row size assumed when sizing pools, which bounds the number of chunks per pool.
_ROW_BYTES = 512


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits and the heuristic for choosing among sequences that can fit a chunk.

    `attention` defaults to the cost of one full-length chunk; a chunk whose own cost exceeds
    `attention` gets a dedicated sequence. `weights` apply to tokens, documents and attention, each
    normalized by its capacity. The "norm" rule minimizes the weighted norm of the capacity left
    after placement; "dot" maximizes the weighted dot product of free capacity and chunk demand.
    """

    tokens: int = 4096
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if min(self.limits) < 1 or self.rule not in ("norm", "dot"):
            raise ValueError(
                'capacities must be positive, and the rule "norm" or "dot"'
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        attention = self.tokens**2 if self.attention is None else self.attention
        return self.tokens, self.documents, attention


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_token_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenize `docs`, append `eos_token_id` to each, and pack them into sequences by best fit.

    Only documents longer than a sequence are split, into full-length chunks and a remainder.
    Returns one row per chunk: `doc_id`, `piece` (zero-based chunk index), `start` within the
    document, `length`, `token_ids` (32-bit little-endian), `sequence_id` and `offset` within the
    sequence. Chunks in a sequence are contiguous.

    Documents are hash-partitioned into pools of about `pool_bytes`, so every pool has the corpus's
    length distribution and the result does not depend on input partitioning. A pool of the default
    size fills over a thousand sequences, and packing it independently costs about one extra.

    Null or empty text yields only the EOS token. Every row is packed, including duplicates and rows
    with a null id, and heavily duplicated rows are spread across pools. Ties on length are broken
    by id. Other columns are ignored, and empty input returns an empty result.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    row_bytes = F.greatest(F.octet_length("text"), F.lit(_ROW_BYTES))
    pools, _ = partition_texts(texts, "pool", row_bytes, pool_bytes)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack_pool(batches, tokenizer, eos_token_id, capacity).to_batches(
            max_chunksize=512
        )
        arrays.release_memory()

    return pools.groupBy("pool").applyInArrow(pack, _CHUNK_SCHEMA)


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's zero-based sequence id and offset, placing the longest chunks first."""
    limits = np.array(capacity.limits, float)
    attention_costs = np.minimum(lengths.astype(float) ** 2, limits[2])
    demands = np.stack([lengths, np.ones(len(lengths)), attention_costs], axis=1)
    scale = np.array(capacity.weights) / limits**2
    sequence_ids, offsets = np.zeros((2, len(lengths)), np.int64)
    free_capacity = np.zeros((3, len(lengths)))
    open_ids = np.zeros(len(lengths), np.int64)
    n_open = n_created = 0
    for chunk in np.argsort(-lengths, kind="stable"):
        demand = demands[chunk]
        residual = free_capacity[:, :n_open] - demand[:, None]
        candidates = np.flatnonzero(residual.min(axis=0) >= 0)
        if not len(candidates):
            chosen = n_open
            free_capacity[:, chosen], open_ids[chosen] = limits, n_created
            n_open, n_created = n_open + 1, n_created + 1
        elif capacity.rule == "norm":
            chosen = candidates[
                (scale @ residual.take(candidates, axis=1) ** 2).argmin()
            ]
        else:
            chosen = candidates[
                ((scale * demand) @ free_capacity.take(candidates, axis=1)).argmax()
            ]
        sequence_ids[chunk], offsets[chunk] = (
            open_ids[chosen],
            limits[0] - free_capacity[0, chosen],
        )
        free_capacity[:, chosen] -= demand
        if not free_capacity[:, chosen].all():
            n_open -= 1
            free_capacity[:, chosen], open_ids[chosen] = (
                free_capacity[:, n_open],
                open_ids[n_open],
            )
    return sequence_ids, offsets


def _pack_pool(
    batches: Iterator[pa.RecordBatch],
    tokenizer: Tokenizer,
    eos_token_id: int,
    capacity: SequenceCapacity,
) -> pa.Table:
    pool = pa.Table.from_batches(batches).sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
    token_ids, token_counts = tokenizer.encode(pool["text"])
    token_ids = np.insert(token_ids, np.cumsum(token_counts), eos_token_id)
    row_indices, starts, lengths = arrays.split_segments(
        token_counts + 1, capacity.tokens
    )
    sequence_ids, offsets = best_fit(lengths, capacity)
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(row_indices),
            "piece": (starts // capacity.tokens).astype(np.int32),
            "start": starts,
            "length": lengths,
            "token_ids": arrays.to_binary_array(
                token_ids, arrays.sizes_to_offsets(lengths)
            ).cast(pa.binary()),
            "sequence_id": pool["pool"][0].as_py() << 32 | sequence_ids,
            "offset": offsets,
        }
    )
