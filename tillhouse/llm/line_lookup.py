"""Look up individual lines without shuffling their documents.

A size-bounded bitmap acts as a Bloom filter on the requested line locations. It has no false
negatives, and the subsequent join drops its few false positives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.documents import (
    DOC_KEY,
    doc_key_columns,
    ship_library,
    text_or_empty,
)

LINE_LOCATION_KEY = [*DOC_KEY, "line"]
# Each line location sets two bits in one 64-bit word.
PLACES_PER_WORD, MOST_WORDS = 4, 1 << 21

_STRIDE = 2654435761


def with_line_texts(locations: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the `text` of the line at each `LINE_LOCATION_KEY` to the materialized `locations`."""
    ship_library(docs.sparkSession)
    schema = "doc_rank long, text_hash long, line int, text string"
    return (
        docs.select(*doc_key_columns(), text_or_empty().alias("text"))
        .mapInArrow(
            partial(_filter_lines_by_bitmap, _build_location_bitmap(locations)), schema
        )
        .dropDuplicates(LINE_LOCATION_KEY)
        .join(locations, LINE_LOCATION_KEY)
    )


def _build_location_bitmap(locations: DataFrame) -> np.ndarray:
    bitmap = np.zeros(
        min(locations.count() // PLACES_PER_WORD + 1, MOST_WORDS), np.int64
    )
    words = (
        locations.selectExpr(f"doc_rank ^ text_hash ^ (line * {_STRIDE}L) AS mark")
        .groupBy(F.expr(f"int(pmod(shiftright(mark, 12), {len(bitmap)})) AS word"))
        .agg(
            F.expr(
                "bit_or(1L << int(mark & 63) | 1L << int(shiftright(mark, 6) & 63)) AS bits"
            )
        )
        .toArrow()
    )
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bitmap


def _filter_lines_by_bitmap(
    bitmap: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in arrays.iter_batch_ranges(
            pc.binary_length(batch["text"]).to_numpy(), 1 << 22
        ):
            docs = batch[start:end]
            lines = pc.split_pattern(docs["text"], "\n")
            line_counts = lines.value_lengths().to_numpy()
            doc_ranks, text_hashes = (
                docs[name].to_numpy().repeat(line_counts) for name in DOC_KEY
            )
            line_numbers = arrays.concat_ranges(0, line_counts)
            location_hashes = doc_ranks ^ text_hashes ^ line_numbers * _STRIDE
            words = bitmap[(location_hashes >> 12) % len(bitmap)]
            might_match = (
                words >> (location_hashes & 63)
                & words >> (location_hashes >> 6 & 63)
                & 1
                == 1
            )
            columns = [
                doc_ranks,
                text_hashes,
                line_numbers.astype(np.int32),
                lines.flatten(),
            ]
            yield pa.record_batch(columns, [*LINE_LOCATION_KEY, "text"]).filter(
                pa.array(might_match)
            )
    arrays.release_memory()
