"""Token ids as flat binary files for training, and their way back.

Documents are encoded and written in ascending order of their ids. A data file is nothing but the ids of its
documents, one after another, as unsigned 16-bit numbers where the vocabulary allows and 32-bit ones
otherwise. The index file beside it has a pair of 64-bit numbers per document, its id and its first token's
place in the data file, and a last pair with the end. A manifest lists the files in order; a prefix sum over
its token counts gives each file's base, so a document's place in the whole corpus is base plus place.

Documents are dealt out by ranges of their ids, and each task streams one range to files of its own, named
by chance. Only finished tasks hand their file names to the manifest, so a lost or repeated task leaves
nothing behind that is read. Files are memory-mapped where the folder is local.

Null texts have only the end token. Repeated rows are written each. Rows without an id come first and get it
back as null. An empty table gives an empty manifest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mfgplan.llm.frames import materialise
from mfgplan.llm.vocabulary import WORD, library_tokenizer, looked_up, shared_cache, small_batches

_NO_ID = -(1 << 63)
# Ids handed on at once when reading.
_IDS_AT_ONCE = 1 << 22


def write_token_files(docs: DataFrame, tokenizer: bytes, folder: str, end_id: int, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Writes the documents' token ids under ``folder`` (a path or URL that all executors reach).

    ``tokenizer`` is the content of a file of the ``tokenizers`` library whose tokens never span white space.
    ``end_id`` closes every document. Returns the manifest: part (the order of the files), file (without its
    ending), width (bytes per id), documents, tokens and base.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)
    width = 2 if max(library_tokenizer(tokenizer).get_vocab_size(with_added_tokens=True), end_id + 1) <= 1 << 16 else 4
    target, root = fs.FileSystem.from_uri(folder)
    target.create_dir(root)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = library_tokenizer(content.value)
        cache = shared_cache("words", content.value)
        end = np.array([end_id], f"<u{width}").tobytes()

        def encode(words: list[str]) -> list[bytes]:
            encoded = library.encode_batch_fast(words, add_special_tokens=False)
            ends = np.cumsum([width * len(e) for e in encoded]).tolist()
            ids = np.fromiter(chain.from_iterable(e.ids for e in encoded), f"<u{width}").tobytes()
            return [ids[a:b] for a, b in zip([0, *ends], ends)]

        file = f"{folder}/{uuid.uuid4().hex}"
        store, path = fs.FileSystem.from_uri(file)
        documents = tokens = 0
        with store.open_output_stream(f"{path}.ids") as data, store.open_output_stream(f"{path}.index") as index:
            for batch in small_batches(batches):
                doc_ids = batch.column(0).fill_null(_NO_ID).to_numpy()
                texts = (t.as_py() for t in batch.column(1))
                sizes = []
                for words, known in looked_up(texts, WORD.findall, encode, cache):
                    sizes.append(data.write(b"".join([*map(known.__getitem__, words), end])) // width)
                places = tokens + np.cumsum([0, *sizes])
                index.write(np.column_stack([doc_ids, places[:-1]]).astype("<i8").tobytes())
                documents, tokens = documents + len(sizes), int(places[-1])
            index.write(np.array([_NO_ID, tokens], "<i8").tobytes())
        if documents:
            yield pa.record_batch([[TaskContext.get().partitionId()], [file], [width], [documents], [tokens]],
                                  pa.schema([("part", pa.int32()), ("file", pa.string()), ("width", pa.int32()),
                                             ("documents", pa.int64()), ("tokens", pa.int64())]))

    ordered = (docs.select(F.col(id_column).cast("long").alias("id"),
                           F.coalesce(F.col(text_column), F.lit("")).alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id", "text"))
    parts = materialise(ordered.mapInArrow(write_part,
                                           "part int, file string, width int, documents long, tokens long"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.withColumn("base", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))


def _content(file: str, dtype: str) -> np.ndarray:
    store, path = fs.FileSystem.from_uri(file)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with store.open_input_file(path) as stream:
        return np.frombuffer(stream.read(), dtype)


def read_token_files(manifest: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Every document of the files: ``id_column``, start (tokens of all documents before it), n_tokens (with the
    end token) and ids (little-endian unsigned 32-bit numbers as binary)."""

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            index = _content(f"{part['file']}.index", "<i8").reshape(-1, 2)
            ids = _content(f"{part['file']}.ids", f"<u{part['width']}")
            places = index[:, 1]
            at = 0
            while at < len(index) - 1:
                to = max(at + 1, int(np.searchsorted(places, places[at] + _IDS_AT_ONCE)) - 1)
                doc_ids = index[at:to, 0]
                own = [ids[a:b].astype("<u4").tobytes() for a, b in zip(places[at:to], places[at + 1:to + 1])]
                yield pa.record_batch([pa.array(doc_ids, mask=doc_ids == _NO_ID), part["base"] + places[at:to],
                                       np.diff(places[at:to + 1]), pa.array(own, pa.binary())],
                                      ["id", "start", "n_tokens", "ids"])
                at = to

    # The manifest is tiny and its files are not: without a number, adaptive execution would read all in one task.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = manifest.select("file", "width", "base").repartition(tasks, "file")
    read = files.mapInArrow(read_parts, "id long, start long, n_tokens long, ids binary")
    return read.withColumnRenamed("id", id_column)
