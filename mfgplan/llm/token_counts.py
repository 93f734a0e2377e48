"""Token counts per document, without the ids.

Texts are cut into pre-tokens, each of which the tokenizer encodes on its own. How many tokens a pre-token has
is counted once; a document's count is the sum over its pre-tokens of their frequency times that number.
The pre-token table of each task is kept in memory, with a bound, and joined there to the documents'
frequencies: shuffled to one table of the corpus, the frequencies alone would outweigh the texts.

Null and empty texts have no tokens. Repeated rows are counted each. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mfgplan.llm.vocabulary import PIECE, library_tokenizer, looked_up, shared_cache, small_batches

TOKEN_LIMIT = 1024


def _splitter(specials: list[str]) -> Callable[[str], list[str]]:
    """Cuts texts into pre-tokens and the special strings among them, which the library looks for first."""
    if not specials:
        return PIECE.findall
    found = re.compile(f"({'|'.join(map(re.escape, sorted(specials, key=len, reverse=True)))})")

    def split(text: str) -> list[str]:
        if not found.search(text):
            return PIECE.findall(text)
        parts = found.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else PIECE.findall(part))]

    return split


def count_tokens(docs: DataFrame, tokenizer: bytes, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = TOKEN_LIMIT) -> DataFrame:
    """``id_column``, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every document.

    ``tokenizer`` is the content of a file of the ``tokenizers`` library with a byte-level pre-tokenizer. No
    special tokens are added; special strings inside texts count as the library reads them.
    """
    content = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = library_tokenizer(content.value)
        split = _splitter([t.content for t in library.get_added_tokens_decoder().values()])
        cache = shared_cache("counts", content.value)

        def sizes(pieces: list[str]) -> list[int]:
            return [len(e) for e in library.encode_batch_fast(pieces, add_special_tokens=False)]

        for batch in small_batches(batches):
            texts = (t.as_py() for t in batch.column(1))
            counts = [sum(times * known[piece] for piece, times in Counter(pieces).items())
                      for pieces, known in looked_up(texts, split, sizes, cache)]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                  ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column), F.lit(""))
    selected = docs.select(F.col(id_column).cast("long").alias("id"), text.alias("text"),
                           F.octet_length(text).cast("long").alias("n_bytes"))
    counted = selected.mapInArrow(count_batches, "id long, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
