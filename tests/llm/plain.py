"""Naive reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from math import exp, log

import numpy as np

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def shingle_set(text, width):
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def find_jaccard_pairs(sets, threshold_pct):
    return {
        (i, j): len(sets[i] & sets[j]) / len(sets[i] | sets[j])
        for i, j in combinations(range(len(sets)), 2)
        if (overlap := len(sets[i] & sets[j]))
        and 100 * overlap >= threshold_pct * (len(sets[i]) + len(sets[j]) - overlap)
    }


def compute_base_counts(text):
    words = WORD_PATTERN.findall(text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": sum(
            bool(WORD_PATTERN.search(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


class KneserNey:
    """Textbook recursive implementation of modified Kneser-Ney smoothing over tuples of symbols."""

    def __init__(self, texts, order):
        self.order = order
        counts = {order: Counter(ngram for text in texts for ngram in self.grams(text))}
        for n in reversed(range(1, order)):
            counts[n] = Counter()
            for ngram, count in counts[n + 1].items():
                counts[n][ngram[1:]] += count if ngram[1] == "begin" else 1
        self.after, self.discounts = defaultdict(dict), {}
        for n, ngram_counts in counts.items():
            count_freqs = Counter(ngram_counts.values())
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            for k in (1, 2, 3):
                can_estimate = (
                    count_freqs[1]
                    and count_freqs[2]
                    and count_freqs[k]
                    and count_freqs[k + 1]
                )
                ratio = (
                    can_estimate
                    and count_freqs[1]
                    / (count_freqs[1] + 2 * count_freqs[2])
                    * count_freqs[k + 1]
                    / count_freqs[k]
                )
                estimate = k - (k + 1) * ratio
                self.discounts[n, k] = (
                    estimate if can_estimate and estimate > 0 else k / 2
                )

    def grams(self, text):
        symbols = ["begin"] * (self.order - 1) + [
            *re.sub("[0-9]", "0", text or "").encode(),
            "end",
        ]
        return [
            tuple(symbols[i : i + self.order])
            for i in range(len(symbols) - self.order + 1)
        ]

    def probability(self, ngram):
        lower_order_prob = self.probability(ngram[1:]) if len(ngram) > 1 else 1 / 255
        next_counts = self.after.get(ngram[:-1])
        if not next_counts:
            return lower_order_prob
        discounts = {
            symbol: self.discounts[len(ngram), min(n, 3)]
            for symbol, n in next_counts.items()
        }
        discounted_count = next_counts.get(ngram[-1], 0) - discounts.get(ngram[-1], 0)
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text):
        return exp(
            -np.mean([log(self.probability(ngram)) for ngram in self.grams(text)])
        )


def without_repeated_lines(texts, window_size):
    seen, results = set(), []
    for text in texts:
        lines, duplicate_indices = (text or "").split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            passage = "\n".join(lines[start : start + window_size])
            if passage in seen and WORD_PATTERN.search(passage):
                duplicate_indices.update(range(start, start + window_size))
            seen.add(passage)
        results.append(
            text
            and "\n".join(
                line for i, line in enumerate(lines) if i not in duplicate_indices
            )
        )
    return results


def find_secret_spans(text):
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    return _find_spans(
        text,
        assign=(key_pattern + assignment_pattern, lambda match: len(match[2]) >= 12),
        access=("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        hex=("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    )


def find_pii_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match[0])]

    def is_valid_card_number(match):
        luhn_digits = "".join(
            str(d * (1 + i % 2)) for i, d in enumerate(reversed(extract_digits(match)))
        )
        return (
            14 <= len(extract_digits(match)) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
        )

    def is_valid_ipv4(match):
        return max(map(int, match[0].split("."))) <= 255

    return _find_spans(
        text,
        email=(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ip=(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_valid_ipv4),
        card=(r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        phone=(
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    )


def _find_spans(text, **detectors):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def format_spans(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def assert_gradients_match(loss_fn, weights, gradients, tolerance=1e-5):
    """Check gradients against central differences along a random direction for each weight array."""
    rng = np.random.default_rng(0)
    for name, values in weights.items():
        direction = rng.normal(size=values.shape)
        loss_plus, loss_minus = (
            loss_fn({**weights, name: values + step * direction})
            for step in (1e-6, -1e-6)
        )
        assert (
            abs((loss_plus - loss_minus) / 2e-6 - (gradients[name] * direction).sum())
            < tolerance
        ), name
