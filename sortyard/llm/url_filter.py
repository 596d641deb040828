"""URL allowlists and blocklists backed by a memory-mapped sorted array of digests.

Spark hashes each rule with 64-bit xxHash and sorts the digests. The index is distributed once per
node as a file that all of its workers memory-map. Each batch of URLs is looked up by binary search,
and every hit is checked against the stored key to rule out hash collisions.

Matching takes two steps. First, a URL's host and parent domains are looked up to get the path
lengths of their rules. Then only path prefixes of those lengths are looked up as rules, so the cost
is independent of both the URL's path length and the number of rules for the site.

Lists too large to broadcast use joins for the same two steps. A Bloom filter drops URLs of unlisted
sites before the joins, and skewed domain and rule keys are salted.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortyard.llm.frames import fold_ascii, mark_bloom_matches
from sortyard.operators.joins import fits_broadcast, salted_join
from sortyard.session import checkpoint, scratch_folder, ship_package
from sortyard.sources.files import write_file

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Spark's xxhash64 uses this seed.
_spark_xxhash64 = partial(xxhash.xxh64_intdigest, seed=42)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, best-matching ``rule`` and ``verdict`` for each ``url``.

    The host follows the first ``://``, with ASCII letters lowercased, and the path excludes any
    query or fragment. A rule matches its host and all subdomains if its path is a prefix of the
    URL's path. The longest rule wins, with ties going to the longer host, then to ``block``.

    A URL that is null or lacks ``://`` has an empty host and path. If no rule matches, ``rule`` is
    null and the verdict is ``default``. Every row is evaluated, including duplicates, and existing
    output columns are overwritten.

    Args:
        pages: DataFrame with a ``url`` column.
        rules: DataFrame with ``RULE_SCHEMA``; may be empty. A null path matches all paths. Rules
            without a host, or with a verdict other than ``allow`` or ``block``, are ignored.
        default: the verdict for URLs that match no rule.
    """
    url = F.coalesce(F.make_valid_utf8("url"), F.lit(""))
    url_parts = {
        "host": fold_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        "path": F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    }
    entries = checkpoint(_build_rule_entries(rules))
    label_count = F.size(F.split("key", r"\."))
    depth = (
        entries.filter(F.size("path_lengths") > 0).agg(F.max(label_count)).first()[0]
        or 1
    )
    match_rules = _match_by_index if fits_broadcast(entries) else _match_by_joins
    result = match_rules(pages.withColumns(url_parts), entries, depth)
    return result.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


class DigestIndex:
    """Lookup by ``key`` in a memory-mapped Arrow file sorted by each key's signed ``digest``."""

    def __init__(
        self, file: str, digest: Callable[[bytes], int] = _spark_xxhash64
    ) -> None:
        self._rows = pa.ipc.open_file(pa.memory_map(file)).get_batch(0)
        self._digests = self._rows["digest"].to_numpy()
        self._digest = digest

    @staticmethod
    def serialize(table: pa.Table) -> bytes:
        batch = pa.record_batch(
            [column.combine_chunks() for column in table], table.schema
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, table.schema) as writer:
            writer.write_batch(batch)
        return sink.getvalue().to_pybytes()

    def get(self, keys: Sequence[str], column: str) -> list:
        """Return the value of ``column`` for each key, or None if the key is missing."""
        lookup_keys = pa.array(keys, self._rows["key"].type)
        digests = np.array(
            [self._digest(key.encode()) for key in keys], np.uint64
        ).view(np.int64)
        positions, ends = (
            np.searchsorted(self._digests, digests, side) for side in ("left", "right")
        )
        found = np.zeros(len(keys), bool)
        while len(pending := np.flatnonzero(~found & (positions < ends))):
            stored_keys = self._rows["key"].take(positions[pending])
            found[pending] = pc.equal(stored_keys, lookup_keys.take(pending))
            positions[pending] += ~found[pending]
        return self._rows[column].take(pa.array(positions, mask=~found)).to_pylist()


def _build_rule_entries(rules: DataFrame) -> DataFrame:
    """Build one entry per host (its rules' ``path_lengths``) and one per rule (its ``verdict``).

    Rule keys separate host and path with ``?``, which cannot occur in a parsed host or path.
    """
    host = fold_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter((host != "") & F.col("verdict").isin(ALLOW, BLOCK))
    host_entries = valid_rules.select(
        host.alias("key"), F.length(path).alias("path_length")
    )
    rule_entries = valid_rules.select(
        F.concat_ws("?", host, path).alias("key"), "verdict"
    )
    return (
        host_entries.unionByName(rule_entries, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.collect_set("path_length").alias("path_lengths"),
            F.max("verdict").alias("verdict"),
        )
    )


def _match_by_index(urls: DataFrame, entries: DataFrame, depth: int) -> DataFrame:
    spark = urls.sparkSession
    ship_package(spark)
    index_table = (
        entries.withColumn("digest", F.xxhash64("key")).orderBy("digest").toArrow()
    )
    index_path = scratch_folder(spark, "url-rules") + ".arrow"
    sc = spark.sparkContext
    sc.addFile(write_file(sc, index_path, DigestIndex.serialize(index_table)))
    filename = posixpath.basename(index_path)

    @F.arrow_udf("rule string, verdict string")
    def find_best_rule(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        index = DigestIndex(SparkFiles.get(filename))
        return _find_best_rules(index, hosts.to_pylist(), paths.to_pylist(), depth)

    best_match = find_best_rule("host", "path")
    return urls.withColumns(
        {"rule": best_match["rule"], "verdict": best_match["verdict"]}
    )


def _find_best_rules(
    index: DigestIndex, hosts: list[str], paths: list[str], depth: int
) -> pa.Array:
    probes_by_host = {host: [] for host in hosts}
    host_domains = [
        (host, domain)
        for host in probes_by_host
        for domain in _get_domain_suffixes(host, depth)
    ]
    path_lengths = index.get([domain for _, domain in host_domains], "path_lengths")
    for (host, domain), lengths in zip(host_domains, path_lengths):
        probes_by_host[host] += [
            (len(domain) + length, len(domain), domain, length)
            for length in lengths or ()
        ]
    for probes in probes_by_host.values():
        probes.sort()
    candidates = [
        (row_index, f"{domain}?{path[:length]}")
        for row_index, (host, path) in enumerate(zip(hosts, paths))
        for _, _, domain, length in probes_by_host[host]
        if length <= len(path)
    ]
    rules = [None] * len(hosts)
    verdicts = [None] * len(hosts)
    candidate_verdicts = index.get([key for _, key in candidates], "verdict")
    # Each URL's candidates are in ascending priority order, so the last match wins.
    for (row_index, key), verdict in zip(candidates, candidate_verdicts):
        if verdict:
            rules[row_index], verdicts[row_index] = key.replace("?", ""), verdict
    columns = [pa.array(rules, pa.string()), pa.array(verdicts, pa.string())]
    return pa.StructArray.from_arrays(columns, ["rule", "verdict"])


def _get_domain_suffixes(host: str, depth: int) -> list[str]:
    """Return the host and its parent domains, limited to those with at most ``depth`` labels."""
    labels = host.rsplit(".", depth)[-depth:]
    return [".".join(labels[start:]) for start in range(len(labels))]


def _match_by_joins(urls: DataFrame, entries: DataFrame, depth: int) -> DataFrame:
    domains = F.array(
        *(F.substring_index("host", ".", -count) for count in range(1, depth + 1))
    )
    prefix = F.left("path", "path_length")
    rule = F.concat("domain", prefix)
    priority = F.struct(
        F.length(rule), F.length("domain"), rule.alias("rule"), "verdict"
    )
    host_entries = entries.filter(F.size("path_lengths") > 0).withColumnRenamed(
        "key", "domain"
    )
    candidates = urls.select(
        "host", "path", F.explode(F.array_distinct(domains)).alias("domain")
    )
    candidates = checkpoint(
        mark_bloom_matches(candidates, host_entries.select("domain"))
        .filter("sieved")
        .distinct()
    )
    prefixes = checkpoint(
        salted_join(
            candidates, host_entries.select("domain", "path_lengths"), ["domain"]
        )
        .select(
            "host", "path", "domain", F.explode("path_lengths").alias("path_length")
        )
        .filter(F.col("path_length") <= F.length("path"))
        .withColumn("key", F.concat_ws("?", "domain", prefix))
    )
    # Checkpoint this side so that AQE can split partitions skewed by a hot URL in the final join.
    best_matches = checkpoint(
        salted_join(prefixes, entries.select("key", "verdict"), ["key"])
        .groupBy("host", "path")
        .agg(F.max(priority).alias("best"))
    )
    best_matches = best_matches.hint(
        "broadcast" if fits_broadcast(best_matches) else "merge"
    )
    nested_urls = urls.select(F.struct("*").alias("row"), "host", "path")
    output_row = F.col("row")
    for name in ("rule", "verdict"):
        output_row = output_row.withField(name, F.col("best")[name])
    return (
        nested_urls.join(best_matches, ["host", "path"], "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )
