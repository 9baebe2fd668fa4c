"""Unoptimized pure-Python reference implementations of the corpus jobs."""

import hashlib
import re
import string
import zlib
from collections import Counter
from itertools import combinations

from tokenizers import Tokenizer

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 16))
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def expected_secret_scan_row(text: str | None) -> tuple:
    spans = secrets(text)
    counts = Counter(kind for kind, _, _ in spans)
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        counts["assign"],
        counts["access"],
        counts["hex"],
        sha256(serialized_spans),
        serialized_spans,
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        diagonal, row[0] = row[0], i
        for j, right_char in enumerate(right, 1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (left_char != right_char)
            )
    return row[-1]


def is_within_edit_distance(left: str, right: str, max_edits: int) -> bool:
    """Check the edit distance bound by recursively trying each edit type at the first mismatch."""
    if max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    mismatch_index = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b), None
    )
    return mismatch_index is None or any(
        is_within_edit_distance(
            left[mismatch_index + i :], right[mismatch_index + j :], max_edits - 1
        )
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def line_rows(
    texts: list[str | None], max_edits=2, min_chars_for_max_edits=30
) -> list[tuple]:
    def is_near_duplicate(left: str, right: str) -> bool:
        scaled_edits = max_edits * max(len(left), len(right)) // min_chars_for_max_edits
        return is_within_edit_distance(left, right, min(max_edits, scaled_edits))

    seen, lines_by_length, rows = set(), {}, []
    for text in texts:
        lines = [] if text is None else text.split("\n")
        kept_lines = []
        exact_count = 0
        near_count = 0
        for raw_line in lines:
            line = raw_line.strip(" \t\v\f\r")
            lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
            candidates = (
                candidate
                for length in lengths
                for candidate in lines_by_length.get(length, [])
            )
            if not line:
                kept_lines.append(raw_line)
                continue
            if line in seen:
                exact_count += 1
                continue
            if any(is_near_duplicate(line, candidate) for candidate in candidates):
                near_count += 1
            else:
                kept_lines.append(raw_line)
            seen.add(line)
            lines_by_length.setdefault(len(line), []).append(line)
        rows.append(
            (
                len(lines),
                exact_count,
                near_count,
                None if text is None else "\n".join(kept_lines),
            )
        )
    return rows


def remove_repeated_substrings(
    texts: list[str | None], window_size: int = 100
) -> list[tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    seen, results = set(), []
    for text in texts:
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if data[start : start + window_size] in seen:
                removal_mask[start : start + window_size] = b"\1" * window_size
            seen.add(data[start : start + window_size])
        spans = [run.span() for run in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def substring_rows(texts: list[str | None]) -> list[tuple]:
    sizes = [len((text or "").encode()) for text in texts]
    return [
        (size, size - len(kept_bytes), len(spans), sha256(kept_bytes))
        for size, (spans, kept_bytes) in zip(sizes, remove_repeated_substrings(texts))
    ]


def token_row(tokenizer: Tokenizer, text: str | None) -> tuple:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    decoded = tokenizer.decode(ids, skip_special_tokens=False)
    return len(ids), sha256(" ".join(map(str, ids))), sha256(decoded)


def url_row(url: str | None, rules) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.translate(_ASCII_LOWERCASE_TABLE)
    matching_rules = [
        (
            len(domain + prefix),
            verdict == "block",
            len(domain),
            domain + prefix,
            verdict,
        )
        for domain, prefix, verdict in rules
        if (host == domain or host.endswith(f".{domain}")) and path.startswith(prefix)
    ]
    return host, path, *(max(matching_rules)[3:] if matching_rules else (None, "allow"))


def quality_row(text: str | None) -> tuple:
    words = re.findall(_WORD_PATTERN, text or "")
    lines = [
        line for line in (text or "").split("\n") if re.search(_WORD_PATTERN, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def overlap_rows(texts: list[str | None], benchmark_items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").translate(_ASCII_LOWERCASE_TABLE),
            )
        )

    ngram_index = {}
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    rows = []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        serialized_ids = ",".join(sorted(map(str, matched_ids)))
        rows.append(
            (
                len(words),
                len(matched_positions),
                len(matched_ids),
                sha256(serialized_ids),
                bool(matched_positions),
            )
        )
    return rows


def shingles(text: str | None, shingle_size: int = 5) -> set[tuple]:
    words = tuple(
        re.findall(_WORD_PATTERN, (text or "").translate(_ASCII_LOWERCASE_TABLE))
    )
    return {
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def link_count_rows(
    texts: list[str | None], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """For each text, count the other texts that meet the Jaccard similarity threshold."""
    link_counts = Counter()
    for (i, left), (j, right) in combinations(
        enumerate(shingles(t, shingle_size) for t in texts), 2
    ):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            link_counts.update((i, j))
    return [(link_counts[i],) for i in range(len(texts))]


def component_rows(
    texts: list[str | None], shingle_size: int = 5, threshold_pct: int = 75
) -> list[tuple]:
    """Return each text's shingle count, component ID and representative flag, using its index as ID."""
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    labels = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            left
            and right
            and 100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                min_label, max_label = sorted((labels[i], labels[j]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return [(len(shingle_sets[i]), label, label == i) for i, label in enumerate(labels)]
