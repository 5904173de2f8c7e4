"""Allow or block URLs using host and path rules, without shuffling the pages.

The rules are compiled into a :class:`DigestArray`, which each worker fetches once. A URL is looked up first by its
host and parent domains, and then by path prefix for the domains that have rules.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrove.errors import InputError
from tallygrove.llm.batches import batch_udf
from tallygrove.llm.columns import url_host, url_path
from tallygrove.llm.digest_array import NOT_FOUND, DigestArray, serialise
from tallygrove.sources.scratch import write_shared_file

VERDICTS = ("allow", "block")
MAX_INDEX_BYTES = 512 * 1024 * 1024
ENTRY_OVERHEAD_BYTES = 17

# Appended to a host to form a sentinel entry indicating that it has rules. It cannot collide with a valid path.
HAS_RULES_MARKER = "?"


@dataclass(frozen=True)
class UrlRules:
    """Compiled rules: the ``SparkFiles`` name of the index, and the host and path byte lengths that bound lookups."""

    file_name: str
    longest_host: int
    path_lengths: tuple[int, ...]


def compile_rules(rules: DataFrame, max_bytes: int = MAX_INDEX_BYTES) -> UrlRules:
    """Compile ``host``, ``path`` and ``verdict`` rows into an index and distribute it to current and future executors.

    Paths must be empty, null or start with ``/``. If a rule has both verdicts, ``block`` takes precedence. Raises
    :class:`InputError` before collecting the rules if any is malformed or the index could exceed ``max_bytes``.
    """
    url = F.concat(F.lit("://"), "host", F.coalesce("path", F.lit("")))
    is_valid = F.col("host").rlike(r"\A[^/?#]+\z") & (
        url_path(url) == F.coalesce("path", F.lit(""))
    )
    rules = rules.select(
        url_host(url).alias("host"),
        url_path(url).alias("path"),
        F.when(
            is_valid, F.array_position(F.lit(list(VERDICTS)), F.col("verdict")) - 1
        ).alias("value"),
    )
    n_malformed, n_bytes, max_host_bytes, path_lengths = rules.selectExpr(
        "count_if(value IS NULL OR value < 0)",
        f"coalesce(sum(2 * (octet_length(host) + {ENTRY_OVERHEAD_BYTES}) + octet_length(path) + 1), 0)",
        "coalesce(max(octet_length(host)), 0)",
        "sort_array(collect_set(octet_length(path)))",
    ).first()
    if n_malformed:
        raise InputError(
            f"{n_malformed} rules lack a plain host, a path from '/' or a verdict out of {VERDICTS}"
        )
    if n_bytes > max_bytes:
        raise InputError(
            f"The rules take up to {n_bytes} bytes on each machine; raise max_bytes to allow that"
        )

    entries = rules.selectExpr(
        f"stack(2, host || path, value, host || '{HAS_RULES_MARKER}', 0L) AS (entry, value)"
    )
    entries = entries.groupBy("entry").agg(F.max("value").alias("value")).toArrow()
    content = serialise(entries["entry"].combine_chunks(), entries["value"].to_numpy())
    file_name = f"url-rules-{uuid.uuid4().hex}.bin"
    rules.sparkSession.sparkContext.addFile(
        write_shared_file(rules.sparkSession, file_name, content)
    )
    return UrlRules(file_name, max_host_bytes, tuple(path_lengths))


def apply_url_rules(
    pages: DataFrame, rules: UrlRules, default: str = "allow", url_col: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule`` (host and path, or null) and its ``verdict`` (or ``default``).

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, with ties going to the
    longer host. A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Rows are processed
    independently, empty input returns no rows, and existing columns with these names are replaced.
    """

    def match_rules(url_parts: pa.StructArray) -> pa.StructArray:
        hosts, paths = (column.cast(pa.binary()) for column in url_parts.flatten())
        return _match_longest_rules(
            DigestArray(SparkFiles.get(rules.file_name)), rules, hosts, paths
        )

    match_udf = batch_udf(
        pages.sparkSession, match_rules, "struct<rule: string, verdict: string>"
    )
    parsed_df = pages.withColumns(
        {"host": url_host(url_col), "path": url_path(url_col)}
    )
    match = match_udf(F.struct("host", "path"))
    return parsed_df.withColumns(
        {"rule": match["rule"], "verdict": F.coalesce(match["verdict"], F.lit(default))}
    )


def _match_longest_rules(
    index: DigestArray, rules: UrlRules, hosts: pa.Array, paths: pa.Array
) -> pa.StructArray:
    rows, domains = _domains_with_rules(index, hosts, rules.longest_host)
    best: dict[int, tuple[int, int, bytes, str]] = {}
    for length in rules.path_lengths:
        eligible = np.flatnonzero(pc.binary_length(paths).to_numpy()[rows] >= length)
        rows = rows[eligible]
        domains = domains.take(eligible)
        candidates = pc.binary_join_element_wise(
            domains, pc.binary_slice(paths, 0, length).take(rows), b""
        )
        values = index.look_up(candidates)
        hits = np.flatnonzero(values != NOT_FOUND)
        matches = zip(
            rows[hits].tolist(),
            domains.take(hits).to_pylist(),
            candidates.take(hits).to_pylist(),
            values[hits],
        )
        for row, domain, rule, value in matches:
            best[row] = max(
                best.get(row, ()), (len(rule), len(domain), rule, VERDICTS[value])
            )
    columns = (
        [best[row][field] if row in best else None for row in range(len(hosts))]
        for field in (2, 3)
    )
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.string()) for column in columns], ["rule", "verdict"]
    )


def _domains_with_rules(
    index: DigestArray, hosts: pa.Array, max_length: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the row index and domain for each host or parent domain with rules, looking up each distinct host once."""
    hosts = hosts.dictionary_encode()
    suffixes = pa.array(
        [_domain_suffixes(host, max_length) for host in hosts.dictionary.to_pylist()],
        pa.list_(pa.binary()),
    )
    has_rules = (
        index.look_up(
            pc.binary_join_element_wise(suffixes.values, HAS_RULES_MARKER.encode(), b"")
        )
        != NOT_FOUND
    )
    suffix_ids_by_row = pa.ListArray.from_arrays(
        suffixes.offsets, np.arange(len(suffixes.values))
    ).take(hosts.indices)
    suffix_ids = suffix_ids_by_row.flatten().to_numpy()
    rows = pc.list_parent_indices(suffix_ids_by_row).to_numpy()
    return rows[has_rules[suffix_ids]], suffixes.values.take(
        suffix_ids[has_rules[suffix_ids]]
    )


def _domain_suffixes(host: bytes, max_length: int) -> list[bytes]:
    labels = (b"." + host)[-max_length - 1 :].split(b".")[1:]
    return [b".".join(labels[start:]) for start in range(len(labels))]
