"""Plain Python reference implementation of the toxicity features and score, computed word by word."""

import math
import string

import numpy as np
import regex

from ludolake.llm.boosting import Split
from ludolake.llm.toxicity import ToxicityModel
from ludolake.llm.toxicity_features import FEATURES, FOLDS, SECOND_PERSON, SEED_TERMS

EDGE_PUNCTUATION = string.punctuation.replace("@", "").replace("$", "") + "«»„“”‘’¿¡…"
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
OBFUSCATION_PATTERNS = (
    r"\pL[013457@$!*]+\pL",
    r"^[015@$]\pL\pL",
    r"^(\pL[._*-]){2,}\pL$",
    r"([a-z])\1\1",
)


def deobfuscate(token: str) -> tuple[str, bool]:
    word = token.lower().strip(EDGE_PUNCTUATION)
    if not any(regex.search(pattern, word) for pattern in OBFUSCATION_PATTERNS):
        return word, False
    decoded = "".join(
        LEETSPEAK_MAP.get(char, char) for char in word if char not in ".*_-"
    )
    return regex.sub(r"(.)\1\1+", r"\1", decoded), True


def features(text: str, tiers: dict[str, int]) -> list[float]:
    tokens = text.split()
    words = [deobfuscate(token)[0] for token in tokens]
    word_tiers = [tiers.get(word, 0) for word in words]
    stem_tiers = [
        max(tiers.get(f"{word[:length]} …", 0) for length in (4, 5, 6))
        for word in words
    ]
    is_abusive = [
        word in SEED_TERMS or 2 in tier_pair
        for word, *tier_pair in zip(words, word_tiers, stem_tiers)
    ]
    is_second_person = [word in SECOND_PERSON for word in words]
    abusive_indices = [i for i, hit in enumerate(is_abusive) if hit]
    hits = {
        "seed": sum(word in SEED_TERMS for word in words),
        "sure_words": word_tiers.count(2),
        "likely_words": len(words) - word_tiers.count(0),
        "sure_stems": stem_tiers.count(2),
        "likely_stems": len(words) - stem_tiers.count(0),
        "abusive": len(abusive_indices),
        "graded": sum(word_tiers) + sum(stem_tiers) + 4 * len(abusive_indices),
    }
    rate_numerators = {f"{name}_density": count for name, count in hits.items()} | {
        "second_person_rate": sum(is_second_person),
        "second_person_proximity": sum(
            any(is_second_person[max(0, i - 4) : i + 5]) for i in abusive_indices
        ),
        "capital_rate": sum(token.isupper() and len(token) > 2 for token in tokens),
        "punctuation_rate": sum(
            len(token) - len(token.strip(EDGE_PUNCTUATION)) for token in tokens
        ),
        "exclamation_rate": text.count("!"),
        "obfuscation_rate": sum(deobfuscate(token)[1] for token in tokens),
    }
    values = {f"{name}_hits": count for name, count in hits.items()}
    values |= {
        name: count / max(1, len(words)) for name, count in rate_numerators.items()
    }
    values |= {
        "abusive_peak": max(
            (sum(is_abusive[i : i + 50]) for i in abusive_indices), default=0
        ),
        "words": len(words),
    }
    return [values[name] for name in FEATURES]


def get_term_tiers(model: ToxicityModel) -> dict[str, int]:
    return dict(
        zip(model.lexicon.terms.to_pylist(), model.lexicon.tiers[FOLDS].tolist())
    )


def score(text: str, model: ToxicityModel) -> float:
    feature_vector = features(text, get_term_tiers(model))
    log_odds = 0.0
    for node in model.trees:
        while isinstance(node, Split):
            node = (
                node.below
                if feature_vector[node.feature] <= node.threshold
                else node.above
            )
        log_odds += node
    return np.interp(1 / (1 + math.exp(-log_odds)), *model.calibration)
