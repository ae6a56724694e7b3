"""Reference implementations of the quality and toxicity models in plain Python, processing one word at a time."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import regex
import xxhash

from cohortcast.llm import quality_ranking, toxicity
from cohortcast.llm.abuse_grammar import SEED_WORDS, STAGES, Role, Word

SEED_WORD_ROLES = {
    word: role for role, words in SEED_WORDS.items() for word in words.split()
}


def fit_logistic_regression(signed_x, weights, prior, penalty):
    """Fit L2-regularized logistic regression by gradient descent with Nesterov momentum."""
    lipschitz = (
        np.linalg.norm(signed_x * np.sqrt(weights)[:, None], 2) ** 2 / 4 + penalty
    )
    momentum = 1 - 2 / (math.sqrt(lipschitz / penalty) + 1)
    coefficients = lookahead = np.array(prior, float)
    for _ in range(3_000):
        gradient = penalty * (lookahead - prior) - signed_x.T @ (
            weights / (1 + np.exp(signed_x @ lookahead))
        )
        updated = lookahead - gradient / lipschitz
        coefficients, lookahead = updated, updated + momentum * (updated - coefficients)
    return coefficients


def quality_features(text, scrambled=False):
    words = regex.findall(r"[^\x20\x09-\x0D]+", text or "")
    patterns = quality_ranking.WORD_PATTERNS.values()
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = [
        sum(bool(regex.search(pattern, word)) for word in words) for pattern in patterns
    ]
    counts += [
        sum(first == second for first, second in pairwise(words)),
        len(trigrams) - len(set(trigrams)),
    ]
    ratios = [count / (len(words) + 3) for count in counts]
    lengths = [
        math.log1p(len(words)) / 10,
        math.log1p(sum(map(len, words)) / max(len(words), 1)) / 3,
    ]

    def hash_features(hashes, n_buckets):
        bucket_counts = Counter(value % n_buckets for value in hashes)
        sqrt_freqs = [
            round(255 * math.sqrt(bucket_counts[i] / (len(hashes) + 3))) / 255
            for i in range(n_buckets)
        ]
        return [sum(sqrt_freqs) / n_buckets] * n_buckets if scrambled else sqrt_freqs

    encoded = [word.lower().encode() for word in words]
    word_tf = hash_features(
        list(map(xxhash.xxh3_64_intdigest, encoded)), quality_ranking.N_WORD_PLACES
    )
    pair_tf = hash_features(
        [256 * a + b for word in encoded for a, b in pairwise(word)],
        quality_ranking.N_PAIR_PLACES,
    )
    return [*ratios, *map(math.sqrt, ratios), *lengths, *word_tf, *pair_tf]


def fit_toxicity_model(texts, labels):
    """Return the learned stems, coefficients and scores for single-line ASCII texts. Whole words end in a space."""
    tokens = [regex.findall(r"[a-z0-9']+|[.!?;,\"]", text.lower()) for text in texts]
    weights = compute_duplicate_weights(texts)
    insult_stems = learn_insults(tokens, labels, weights)
    features = np.array(
        [clause_features(doc_tokens, tuple(insult_stems)) for doc_tokens in tokens]
    )
    signed_x = features.round(2) * (2 * np.array(labels) - 1)[:, None]
    coefficients = fit_logistic_regression(
        signed_x, np.array(weights), np.array(toxicity.DEFAULT_COEFFICIENTS), 1.0
    )
    return insult_stems, coefficients, 1 / (1 + np.exp(-features @ coefficients))


def compute_duplicate_weights(texts):
    def hash_shingle(words):
        state = 0
        for word in words:
            state = (
                (state + xxhash.xxh3_64_intdigest(word.encode()))
                * 0x9E3779B97F4A7C15
                % 2**64
            )
            state ^= state >> 29
        return state

    docs = [text.lower().split() for text in texts]
    sketches = [
        sorted({hash_shingle(doc[start : start + 5]) for start in range(len(doc) - 4)})[
            :4
        ]
        for doc in docs
    ]
    doc_freqs = Counter(key for sketch in sketches for key in sketch)
    return [1 / max(doc_freqs[key] for key in sketch) for sketch in sketches]


def learn_insults(tokens, labels, weights):
    stem_counts, totals = {}, np.zeros(2)
    for doc_tokens, label, weight in zip(tokens, labels, weights):
        for word in set(doc_tokens):
            totals[label] += weight
            for stem in [
                f"{word} ",
                *(
                    word[:length]
                    for length in toxicity.STEM_LENGTHS
                    if length <= len(word)
                ),
            ]:
                stem_counts.setdefault(stem, np.zeros(2))[label] += weight

    def is_insult(counts):
        evidence = sum(
            n * math.log(n / counts.sum() / (total / totals.sum()))
            for n, total in zip(counts, totals)
            if n
        )
        clean_rate, toxic_rate = counts / totals
        return (
            toxic_rate >= toxicity.MIN_ODDS_RATIO * clean_rate
            and evidence >= toxicity.MIN_EVIDENCE
        )

    accepted = {}
    for stem in sorted(stem_counts, key=len, reverse=True):
        residual = stem_counts[stem] - sum(
            counts for longer, counts in accepted.items() if longer.startswith(stem)
        )
        if is_insult(stem_counts[stem]) and is_insult(residual.clip(min=0)):
            accepted[stem] = residual
    return sorted(accepted)


def clause_features(tokens, insults):
    clauses = [[]]
    for token in tokens:
        clauses[-1].append(
            Word(
                SEED_WORD_ROLES.get(
                    token,
                    Role.INSULT if f"{token} ".startswith(insults) else Role.OTHER,
                )
            )
        )
        if clauses[-1][-1].role == Role.STOP:
            clauses.append([])
    weights = [0.0] * len(clauses)
    for clause_index, words in enumerate(clauses):
        for stage in STAGES:
            state = stage.start
            for position, word in enumerate(words):
                state, words[position], weight = stage.arc(state, word)
                weights[clause_index] += weight
    total = sum(weights)
    return [
        1,
        math.log1p(total),
        math.log1p(100 * total / (len(tokens) + 25)),
        min(max(max(weights) - 1, 0), 4),
    ]
