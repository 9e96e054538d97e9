import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from docketlake.llm import jobs
from tests.llm.support import make_text
from tests.support import assert_rows_equal, load

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance):
    components = {simhash: {simhash} for simhash in fingerprints}
    for left, right in combinations(components, 2):
        if ((left ^ right) & ALL_BITS).bit_count() <= max_distance and components[
            left
        ] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {simhash: min(component) for simhash, component in components.items()}


def reference_groups(rows):
    hashes = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_components([value for _, value in hashes], 4)
    sizes = Counter(roots[value] for _, value in hashes)
    group_ids = {}
    for doc_id, value in sorted(row for row in hashes if row[0] is not None):
        group_ids.setdefault(roots[value], doc_id)
    return [
        (doc_id, f"{value:016x}", group_ids.get(roots[value]), sizes[roots[value]])
        for doc_id, value in hashes
    ]


def make_near_duplicates():
    original = make_text("original", 400)
    return [
        (doc_id, f"{original} {make_text(doc_id, doc_id % 12)}") for doc_id in range(60)
    ]


def test_job_matches_brute_force(spark, data_dir):
    rows = [(row["doc_id"], row["text"]) for row in load(data_dir, "documents")]
    assert_rows_equal(jobs.near_duplicates(spark, data_dir), reference_groups(rows))
