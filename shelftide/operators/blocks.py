"""Shuffle large numbers of wide rows as compressed columnar blocks.

Shuffle compression is row-oriented, so it works well only when adjacent rows are similar. The larger the market, the
fewer dates per listing each task reads, and the more bytes each row takes. Columnar encoding keeps the size per row
roughly constant at any scale.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, arrow_udf, col, inline, xxhash64
from pyspark.sql.types import ArrayType, StructField, StructType

# Bytes a task buffers before splitting them into blocks, so that blocks stay large when there are many partitions.
GATHERED_BYTES = 128 << 20

# Cap the block size: each block is decoded in full, and larger ones barely compress better.
BLOCK_ROWS = 5_000
BLOCK_BYTES = 8 << 20

_PARQUET_OPTIONS = {
    "compression": "zstd",
    "compression_level": 3,
    "use_dictionary": False,
    "write_statistics": False,
}


def repartition_by_id(
    rows: DataFrame, n_partitions: int, partition_col: str
) -> DataFrame:
    """Repartition like `DataFrame.repartitionById` on a non-null int `partition_col`, which becomes the last column.

    That column is stored outside the blocks, so windows and aggregations whose keys include it don't shuffle again.
    """
    buffer_bytes = GATHERED_BYTES
    block_rows = BLOCK_ROWS
    block_bytes = BLOCK_BYTES
    parquet_options = _PARQUET_OPTIONS

    # These functions are nested so that they are serialized with the job.
    def coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size = [], 0
        for batch in (batch for batch in batches if batch.num_rows):
            buffer.append(batch)
            if (size := size + batch.nbytes) >= buffer_bytes:
                buffer, size = [pa.concat_batches(buffer)], 0
                yield buffer.pop()
        if buffer:
            buffer = [pa.concat_batches(buffer)]
            yield buffer.pop()

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            partition_ids = batch[partition_col].to_numpy()
            payload = batch.drop_columns(partition_col)
            rows_per_block = max(
                min(block_rows, block_bytes * len(partition_ids) // batch.nbytes), 1
            )
            order = np.argsort(partition_ids, kind="stable")
            for partition_rows in np.split(
                order, np.flatnonzero(np.diff(partition_ids[order])) + 1
            ):
                for row_indices in np.array_split(
                    partition_rows, -(-len(partition_rows) // rows_per_block)
                ):
                    block = pa.BufferOutputStream()
                    parquet.write_table(
                        pa.table(payload.take(row_indices)),
                        block,
                        store_schema=False,
                        **parquet_options,
                    )
                    yield pa.record_batch(
                        {
                            partition_col: partition_ids[row_indices[:1]],
                            "_block": [block.getvalue().to_pybytes()],
                        }
                    )

    def decode_blocks(blocks: pa.Array) -> pa.Scalar:
        tables = [
            parquet.ParquetFile(pa.BufferReader(block.as_buffer())).read(
                use_threads=False
            )
            for block in blocks
        ]
        payload = pa.concat_tables(tables)
        # Arrow transfers one list per column several times faster than a list of rows.
        column_lists = [
            pa.ListArray.from_arrays([0, len(payload)], chunks.combine_chunks())
            for chunks in payload.columns
        ]
        return pa.StructArray.from_arrays(column_lists, payload.column_names)[0]

    payload_schema = rows.drop(partition_col).schema.toNullable()
    decode_udf = arrow_udf(
        decode_blocks,
        StructType(
            [StructField(f.name, ArrayType(f.dataType)) for f in payload_schema]
        ),
    )
    shuffled = rows.mapInArrow(
        encode_blocks, f"`{partition_col}` int, _block binary"
    ).repartitionById(n_partitions, col(partition_col))
    # Spark preserves the output partitioning through an aggregate; after a scalar UDF it would shuffle again.
    decoded = shuffled.groupBy(partition_col, xxhash64("_block")).agg(
        decode_udf("_block").alias("_columns")
    )
    return decoded.select("_columns.*", partition_col).select(
        inline(arrays_zip(*payload_schema.names)), partition_col
    )
