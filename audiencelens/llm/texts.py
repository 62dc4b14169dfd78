"""Helpers that the corpus operators share: reading tables, cutting lineage
with written tables, and running a function over whole texts in Arrow batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from audiencelens.plans.workspace import new_run_folder

#: Arrow types of the result columns, by their Spark names.
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<binary>": pa.list_(pa.binary()),
    "array<struct<item_id:bigint,score:double,position:int>>": pa.list_(
        pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("position", pa.int32())])
    ),
    "array<struct<kind:string,start:int,end:int>>": pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    ),
    "array<struct<start:int,end:int,score:double>>": pa.list_(
        pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    ),
}
#: Texts are handed to Python functions in groups of about this many bytes,
#: so memory does not depend on how long the texts of a batch are.
GROUP_BYTES = 2 << 20
#: ... and of at most this many texts, which bounds the features made of short ones.
GROUP_ROWS = 1000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """The same rows, written to the cluster's shared folder and read back.

    A lost executor then costs a re-read, not a recomputation, and Spark
    knows the table's true size when it chooses a join.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo ``divisor``; deals rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def text_groups(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Slices of a batch with their texts in UTF-8; a null text is empty."""
    texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
    start = size = 0
    found: list[bytes] = []
    for i in range(len(texts)):
        found.append(texts[i].as_py() or b"")
        size += len(found[-1])
        if size >= GROUP_BYTES or len(found) == GROUP_ROWS or i == len(texts) - 1:
            yield batch.slice(start, i + 1 - start), found
            start, size, found = i + 1, 0, []


def map_texts(
    docs: DataFrame,
    keep: list[str],
    results: dict[str, str],
    build: Callable[[], Callable[[list[bytes]], dict]],
) -> DataFrame:
    """Run a function over every whole text.

    ``build()`` runs once a task and returns the function, which takes a list
    of UTF-8 texts and returns a list or array for each name in ``results``
    (name to Spark type). The columns in ``keep`` pass through unchanged.
    """
    made_fields = StructType.fromDDL(", ".join(f"{name} {kind}" for name, kind in results.items()))
    schema = StructType([docs.schema[c] for c in keep] + made_fields.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = build()
        for batch in batches:
            for part, texts in text_groups(batch):
                made = function(texts)
                columns = [part.column(part.schema.get_field_index(c)) for c in keep]
                columns += [pa.array(made[name], ARROW_TYPES[kind]) for name, kind in results.items()]
                yield pa.RecordBatch.from_arrays(columns, names=[*keep, *results])

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(run, schema)


#: Maps A-Z to lower case and ASCII white space, control characters and punctuation to spaces.
PLAIN_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def plain_words(text: bytes) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return text.translate(PLAIN_BYTES).split()


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, size: int) -> DataFrame:
    """doc_id, text and label (0 or 1) of at most ``size`` labelled documents.

    The rows of ``labels`` where ``usable`` holds are taken in order of a hash
    of their id, so every run takes the same ones. A row with a null label or
    id is never taken.
    """
    order = [F.xxhash64("doc_id"), "doc_id", "label"]
    usable_rows = labels.where(usable & F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = usable_rows.select("doc_id", F.col(label).cast("int").alias("label")).orderBy(*order).limit(size)
    # ``size`` ids and labels at most.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
