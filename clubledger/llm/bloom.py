"""Size-bounded Bloom filters, built from a DataFrame and broadcast so tasks can filter rows before a shuffle."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.llm.tasks import prepare_workers

# A filter uses about four 64-bit cells per entry, up to this limit (32 MB).
MAX_CELLS = 1 << 22
# At this many entries, a maximum-size filter has a false positive rate of about 20%.
CAPACITY = 16 * MAX_CELLS

_HASH_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes. The low bits select a cell and the high bits select four bits in it.

    There are no false negatives, regardless of how full the filter is.
    """

    cells: Broadcast

    @classmethod
    def of(cls, materialized: DataFrame, hashes: Column) -> "BloomFilter":
        n_cells = min(1 << (4 * materialized.count()).bit_length(), MAX_CELLS)
        bits = F.expr(
            " | ".join(
                f"shiftleft(1L, int(shiftright(entry, {shift}) & 63))"
                for shift in _HASH_BIT_SHIFTS
            )
        )
        cell = F.col("entry").bitwiseAND(n_cells - 1).alias("cell")
        cell_bits = (
            materialized.select(hashes.alias("entry"))
            .groupBy(cell)
            .agg(F.bit_or(bits).alias("bits"))
            .toArrow()
        )
        cells = np.zeros(n_cells, np.int64)
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
        prepare_workers(materialized.sparkSession)
        return cls(materialized.sparkSession.sparkContext.broadcast(cells))

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that might be in the filter."""
        cells = self.cells.value
        cell_bits = cells.take(hashes & (len(cells) - 1))
        indices = np.flatnonzero(cell_bits != 0)
        for shift in _HASH_BIT_SHIFTS:
            indices = indices[
                (cell_bits.take(indices) >> (hashes.take(indices) >> shift & 63)) & 1
                == 1
            ]
        return indices

    def passes(self, hashes: Column) -> Column:
        """Return a predicate that is true where a hash might be in the filter. ``hashes`` must not contain nulls."""

        @F.arrow_udf("boolean")
        def probe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                might_contain = np.zeros(len(batch), bool)
                might_contain[self.places(batch.to_numpy())] = True
                yield pa.array(might_contain)

        # The UDF is deterministic. The flag only stops the optimiser from copying it to the other side of a join.
        return probe.asNondeterministic()(hashes)
