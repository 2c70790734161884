"""Best-fit packing of documents into training sequences of fixed length.

Documents are cut into pieces no longer than a sequence and sorted by length
over the cluster, longest first.  Packing then goes in rounds.  A round places
all pieces of one length at once: each goes into the smallest gap that holds
it, the k-th piece into the k-th gap; where gaps run out, new sequences open.
The gaps are updated and the next round follows.

Which gaps a round fills depends only on how many pieces and gaps there are of
each length, so the rounds run over runs of equal gaps, whose number is bounded
by the sequence length.  Pieces then look up their place by their rank."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.tables import ranked, read_table, saved, unused_name
from halyard.llm.tokenizing import default_vocabulary, encoder, shared_ranks

SEQUENCE = 2048
END = 0  # id that closes every document


def best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Place all pieces, given how many there are of each length.

    Pieces are ranked by length, longest first.  Returns runs: pieces ``rank``
    to ``rank + n - 1`` go to sequences ``sequence`` to ``sequence + n - 1``, at
    ``offset``."""
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    placed, rank, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        left, gap = counts[length], length
        while left:
            while gap <= capacity and not gaps[gap]:
                gap += 1
            if gap <= capacity:
                sequence, n = gaps[gap].pop()
            else:
                gap, sequence, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            used = min(n, left)
            if used < n:
                gaps[gap].append((sequence + used, n - used))
            placed.append((rank, used, sequence, capacity - gap))
            gaps[gap - length].append((sequence, used))
            rank, left, gap = rank + used, left - used, min(gap, max(length, gap - length))
    return pd.DataFrame(placed, columns=["rank", "n", "sequence", "offset"], dtype=np.int64)


def packed(pieces: DataFrame, length_col: str = "length", capacity: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences are filled from
    0 without gaps between pieces.  Lengths run from 1 to ``capacity``.

    New columns get other names, with underscores appended, where ``pieces``
    has theirs.  Every row is placed once, equal rows apart."""
    sequence_col, offset_col, rank_col = (unused_name(pieces, c) for c in ("sequence_id", "offset", "rank"))
    counts = {r[0]: r[1] for r in pieces.groupBy(length_col).count().collect()}
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"lengths must run from 1 to {capacity}")
    runs = pieces.sparkSession.sparkContext.broadcast(best_fit(counts, capacity))

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = runs.value
        starts = table["rank"].to_numpy()
        for batch in batches:
            rank = batch.pop(rank_col).to_numpy()
            run = table.iloc[np.searchsorted(starts, rank, side="right") - 1]
            yield batch.assign(**{sequence_col: run["sequence"].to_numpy() + rank - run["rank"].to_numpy(),
                                  offset_col: run["offset"].to_numpy()})

    schema = T.StructType([*pieces.schema.fields, T.StructField(sequence_col, T.LongType()), T.StructField(offset_col, T.LongType())])
    mixed = F.xxhash64(*[c for c, t in pieces.dtypes if "map" not in t])  # deals out pieces of one length
    return ranked(pieces, F.desc(length_col), mixed, name=rank_col).mapInPandas(placed, schema)


def _cut(batches: Iterator[pd.DataFrame], ranks: Broadcast, capacity: int) -> Iterator[pd.DataFrame]:
    encode = encoder(ranks.value)
    for batch in batches:
        rows = []
        for doc, ids in zip(batch["id"], encode(batch["text"].tolist())):
            ids = np.array([*ids, END], dtype="<u4")
            first = (len(ids) - 1) % capacity + 1
            cuts = [0, *range(first, len(ids) + 1, capacity)]
            rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b])) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])


def pieces_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None,
              capacity: int = SEQUENCE) -> DataFrame:
    """The token pieces of every document: ``id_col``, ``piece`` (from 0),
    ``start`` (ids of the document before it), ``length`` and ``ids_crc32``, the
    checksum of its ids as little-endian 32-bit numbers.

    A document's ids are those of its whole text and a closing 0; null and
    empty texts have only that.  Only longer documents are cut: the first piece
    takes what is left over, the others are full."""
    ranks = shared_ranks(docs.sparkSession, vocabulary or default_vocabulary())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["id"], *T._parse_datatype_string("piece int, start long, length long, ids_crc32 long").fields])
    return rows.mapInPandas(lambda batches: _cut(batches, ranks, capacity), schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packed(saved(pieces_of(read_table(spark, data_dir, "documents"))))
