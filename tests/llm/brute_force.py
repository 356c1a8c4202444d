"""Brute-force reference implementations of the operators, over lists of ``(doc_id, text)``."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations

Rows = list[tuple[int | None, str | None]]


def lowered(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence: list | bytes, width: int) -> list:
    sequence = sequence if isinstance(sequence, bytes) else tuple(sequence)
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def covered_positions(starts: list[int], width: int) -> set[int]:
    return {start + offset for start in starts for offset in range(width)}


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    next_positions = {pos + 1 for pos in positions}
    return list(
        zip(sorted(positions - next_positions), sorted(next_positions - positions))
    )


def unigram_scores(training_rows: Rows, rows: Rows) -> list[tuple]:
    """Return each row's id, token count, in-vocabulary token count and log10 probability with add-one smoothing."""
    counts = Counter(
        token
        for _, text in training_rows
        for token in (*split_words(lowered(text)), None)
    )
    smoothed_total = counts.total() + len(counts) + 1
    token_freqs = [
        (doc_id, [counts[token] for token in (*split_words(lowered(text)), None)])
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((count + 1) / smoothed_total) for count in freqs),
        )
        for doc_id, freqs in token_freqs
    ]


def classify_url(url: str | None, rules: list[tuple[str, str, str]]) -> tuple:
    """Return the URL's host, path, longest matching rule and verdict."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lowered(host), slash + path
    matching_rules = [
        (len(rule_host + path_prefix), len(rule_host), rule_host + path_prefix, verdict)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def quality_metrics(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated trigrams; flag base rule failure."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = Counter(windows(words, 3))
    num_repeated = len(
        covered_positions(
            [
                start
                for start, trigram in enumerate(windows(words, 3))
                if trigrams[trigram] > 1
            ],
            3,
        )
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def quality_verdicts(rows: list[tuple[str | None, str | None]]) -> list[tuple]:
    """Return, for each ``(text, host)``, whether it is kept and the host's failure rate under the fitted prior."""
    doc_metrics = [(quality_metrics(text), host) for text, host in rows]
    failures_by_host = defaultdict(list)
    for (
        num_words,
        num_chars,
        num_symbols,
        num_duplicate_lines,
        _,
        failed,
    ), host in doc_metrics:
        if host is not None:
            failures_by_host[host].append(
                failed
                or 10 * num_symbols > num_chars
                or 50 * num_duplicate_lines > num_words
            )
    sizes = [len(flags) for flags in failures_by_host.values()]
    mean = Fraction(sum(map(sum, failures_by_host.values())), sum(sizes))
    ss_between = sum(
        len(flags) * (Fraction(sum(flags), len(flags)) - mean) ** 2
        for flags in failures_by_host.values()
    )
    denominator = sum(size * (1 - Fraction(size, sum(sizes))) for size in sizes) - (
        len(sizes) - 1
    )
    correlation = min(
        max(ss_between / (mean * (1 - mean)) - (len(sizes) - 1), 0) / denominator,
        Fraction(1, 3),
    )
    rates = {None: mean}
    for host, flags in failures_by_host.items():
        weight = len(flags) * correlation / (1 + (len(flags) - 1) * correlation)
        rates[host] = weight * Fraction(sum(flags), len(flags)) + (1 - weight) * mean
    return [
        (not metrics[-1] and 2 * (1 - rates[host]) >= 1 - mean, float(rates[host]))
        for metrics, host in doc_metrics
    ]


def similar_documents(
    rows: Rows, threshold: Fraction = Fraction(4, 5), width: int = 5
) -> list[tuple]:
    """Return each row's id, shingle count, smallest id in its connected component and number of near-duplicates."""
    doc_words = [split_words(lowered(text)) for _, text in rows]
    shingles = [
        set(windows(words, min(width, len(words)))) if words else set()
        for words in doc_words
    ]
    components, degrees = [{i} for i in range(len(rows))], Counter()
    for left, right in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        if (
            min_size
            and min_size * threshold.denominator >= max_size * threshold.numerator
        ):
            overlap = len(shingles[left] & shingles[right])
            if overlap and overlap >= threshold * (min_size + max_size - overlap):
                degrees.update((left, right))
                if left not in components[right]:
                    merged = components[left] | components[right]
                    components = [
                        merged if i in merged else component
                        for i, component in enumerate(components)
                    ]
    ids_by_component = (
        [rows[i][0] for i in component if rows[i][0] is not None]
        for component in components
    )
    return [
        (doc_id, len(shingles[i]), min(member_ids, default=None), degrees[i])
        for i, ((doc_id, _), member_ids) in enumerate(zip(rows, ids_by_component))
    ]


def repeated_bytes(rows: Rows, width: int = 50) -> list[tuple]:
    """Return each row's id, byte count, removed spans and remaining bytes."""
    ranked = [
        (math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank = {
        window: rank
        for rank, data in sorted(ranked, reverse=True)
        for window in windows(data, width)
    }
    result = []
    for (doc_id, _), (rank, data) in zip(rows, ranked):
        removed = covered_positions(
            [
                start
                for start, window in enumerate(windows(data, width))
                if min_rank[window] < rank
            ],
            width,
        )
        remaining = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        result.append((doc_id, len(data), positions_to_spans(removed), remaining))
    return result


def repeated_phrases(rows: Rows, width: int = 35) -> list[tuple]:
    """Return each row's id, word count, removed spans and remaining text."""
    counts = Counter(
        ngram for _, text in rows for ngram in windows(split_words(text), width)
    )
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        removed = covered_positions(
            [
                start
                for start, ngram in enumerate(windows(words, width))
                if counts[ngram] > 1
            ],
            width,
        )
        remaining = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result.append((doc_id, len(words), positions_to_spans(removed), remaining))
    return result


def contamination(
    rows: Rows, items: Rows, width: int = 10, slop: int = 0
) -> list[tuple]:
    """Return each row's id, word count, contaminated word count and matched item ids."""

    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    def has_subsequence(span: list[str], ngram: tuple) -> bool:
        remaining = iter(span)
        return all(word in remaining for word in ngram)

    by_first_word = defaultdict(list)
    for item_id, text in items:
        for ngram in windows(tokenize(text), min(width, len(tokenize(text))) or 1):
            by_first_word[ngram[0]].append((item_id, ngram))
    result = []
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        vocab = set(words)
        candidates = {
            word: [entry for entry in by_first_word[word] if vocab.issuperset(entry[1])]
            for word in vocab
        }
        for start, word in enumerate(words):
            for item_id, ngram in candidates[word]:
                for end in range(
                    start + len(ngram), min(start + len(ngram) + slop, len(words)) + 1
                ):
                    span = words[start:end]
                    if (
                        has_subsequence(span, ngram)
                        and not has_subsequence(span[1:], ngram)
                        and not has_subsequence(span[:-1], ngram)
                    ):
                        matched_positions.update(range(start, end))
                        matched_ids.add(item_id)
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return result


def fill_in_middle(doc_id: int | None, text: str | None) -> tuple:
    """Return the unit count, FIM format, prefix and middle lengths in characters, and output text."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(digest[start : start + 8], 16) for start in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    mid_start, mid_end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = (
        "".join(part)
        for part in (units[:mid_start], units[mid_start:mid_end], units[mid_end:])
    )
    if draws[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )
