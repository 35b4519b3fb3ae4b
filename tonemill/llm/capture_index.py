"""A two-level index mapping URLs to capture locations in a web archive.

Key-value lines are sorted by key and written to shards of compressed blocks. Each shard ends with
a sparse block index, and a small manifest table lists the shards. Lookups binary-search both
levels and then read only the required blocks.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from tonemill.functions.arrow import shared
from tonemill.llm.block_files import BlockReader, BlockWriter
from tonemill.llm.frames import map_rows
from tonemill.runtime import collect_at_most

# Keys are printable ASCII, so appending this to a prefix gives an upper bound for a prefix scan.
_MAX_KEY_CHAR = "\x7f"
MAX_SHARDS = 200_000


class _Extent(NamedTuple):
    """The key range and byte range of a data block or of a shard's block index."""

    first_key: str
    last_key: str
    file: str
    offset: int
    length: int


_EXTENT_SCHEMA = (
    "first_key string, last_key string, file string, offset long, length long"
)


def url_key(url: Column | str) -> Column:
    """A URL's sort key, which keeps a site together: ``org,example,news)/a?b=1&c=2``.

    The host is reversed. Case, the order of arguments, scheme, user, fragment, a leading www and
    the ports 80 and 443 make no difference. Bytes outside printable ASCII are percent-encoded. Any
    string has a key, and null has that of the empty string.
    """
    normalised = lower(trim(coalesce(url, lit(""))))
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?([^/?#:]*)(:[^/?#]*)?([^?#]*)\??([^#]*)"
    host, port, path, query = (
        regexp_extract(normalised, pattern, idx) for idx in (1, 2, 3, 4)
    )
    host_labels = split(regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")
    sorted_query = array_join(sort_array(split(query, "&")), "&")
    key = concat(
        array_join(reverse(host_labels), ","),
        regexp_replace(port, "^:(80|443)?$", ""),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(concat(lit("?"), sorted_query)),
    )

    def percent_encode(segment: Column) -> Column:
        escaped = lower(regexp_replace(F.hex(segment), "..", "%$0"))
        return when(segment.rlike("^[!-~]"), segment).otherwise(escaped)

    segments = regexp_extract_all(key, lit("[!-~]+|[^!-~]+"), 0)
    return array_join(transform(segments, percent_encode), "")


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in a folder accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(self, entries_df: DataFrame, block_lines: int = 1_000) -> None:
        """Build a new (key, value) index. Keys must be printable ASCII and values single lines."""
        folder = f"{self.folder}/blocks"

        def write_shard(rows: Iterator[tuple]) -> Iterator[_Extent]:
            blocks = iter(lambda: list(islice(rows, block_lines)), [])
            for first_block in islice(blocks, 1):
                with BlockWriter(folder, ".cdxj.gz") as writer:
                    block_index = []
                    for block in chain([first_block], blocks):
                        location = writer.append(
                            "".join(f"{k} {v}\n" for k, v in block).encode()
                        )
                        block_index.append(
                            _Extent(block[0][0], block[-1][0], writer.name, *location)
                        )
                    location = writer.append(json.dumps(block_index).encode())
                yield _Extent(
                    block_index[0].first_key,
                    block_index[-1].last_key,
                    writer.name,
                    *location,
                )

        sorted_df = entries_df.select("key", "value").orderBy("key")
        map_rows(sorted_df, write_shard, _EXTENT_SCHEMA).write.parquet(
            f"{self.folder}/shards"
        )

    def look_up(self, prefixes_df: DataFrame) -> DataFrame:
        """Return (prefix, key, value) for each distinct ``prefix`` and every key starting with it.

        A prefix's blocks are distributed across tasks, so large sites do not cause data skew.
        """
        folder = f"{self.folder}/blocks"
        shards_df = self.spark.read.schema(_EXTENT_SCHEMA).parquet(
            f"{self.folder}/shards"
        )
        shard_rows = collect_at_most(shards_df, MAX_SHARDS, "index shards").to_pylist()
        shards = shared(sorted(_Extent(**shard) for shard in shard_rows))

        def find_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
            with BlockReader(folder) as reader:

                @lru_cache(maxsize=4)
                def read_block_index(shard: _Extent) -> list[_Extent]:
                    return [
                        _Extent(*block) for block in json.loads(reader.read(*shard[2:]))
                    ]

                for (prefix,) in rows:
                    for shard in _filter_extents_by_prefix(shards.value, prefix):
                        for block in _filter_extents_by_prefix(
                            read_block_index(shard), prefix
                        ):
                            yield prefix, block.file, block.offset, block.length

        def read_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
            with BlockReader(folder) as reader:
                read_lines = lru_cache(1)(
                    lambda *location: reader.read(*location).decode().split("\n")[:-1]
                )
                for prefix, *location in rows:
                    lines = read_lines(*location)
                    start, stop = (
                        bisect_left(lines, key)
                        for key in (prefix, prefix + _MAX_KEY_CHAR)
                    )
                    yield from (
                        (prefix, *line.split(" ", 1)) for line in lines[start:stop]
                    )

        distinct_prefixes_df = (
            prefixes_df.select("prefix").dropna().distinct().orderBy("prefix")
        )
        block_schema = "prefix string, file string, offset long, length long"
        blocks_df = map_rows(distinct_prefixes_df, find_blocks, block_schema)
        partitioned_df = blocks_df.repartition("file", "offset").sortWithinPartitions(
            "file", "offset"
        )
        return map_rows(
            partitioned_df, read_blocks, "prefix string, key string, value string"
        )


def _filter_extents_by_prefix(
    extents: Sequence[_Extent], prefix: str
) -> Sequence[_Extent]:
    """Return the extents that may contain a key with the prefix. ``extents`` must be sorted."""
    start = bisect_left(extents, prefix, key=attrgetter("last_key"))
    return extents[
        start : bisect_left(
            extents, prefix + _MAX_KEY_CHAR, key=attrgetter("first_key")
        )
    ]
