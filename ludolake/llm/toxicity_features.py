"""Extract dense toxicity features and learn a lexicon of abusive terms from labelled documents."""

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludolake.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    hash_strings,
    run_starts,
    split_words,
    rebatch_by_text_size,
)

FOLDS = 4

# Common English insults, which give the model a baseline signal when labels are scarce.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "dumb",
    "fool",
    "fuck",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "scum",
    "shit",
    "stupid",
)
# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "you're",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "deine",
    "euch",
    "tu",
    "toi",
    "ton",
    "vous",
    "votre",
    "tú",
    "usted",
    "ustedes",
    "vosotros",
)
LEXICONS = (
    "seed",
    "sure_words",
    "likely_words",
    "sure_stems",
    "likely_stems",
    "abusive",
    "graded",
)
# Counts are listed first so that they win ties against densities, which are diluted in long texts.
FEATURES = (
    *(f"{lexicon}_{metric}" for metric in ("hits", "density") for lexicon in LEXICONS),
    "abusive_peak",
    "second_person_rate",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "words",
)

_LIKELY, _SURE = 1, 2
_MIN_PURITY = {_LIKELY: 0.7, _SURE: 0.9}
_STEM_LENGTHS = (4, 5, 6)
_STEM_MARKER = " …"
_PEAK_SPAN, _PROXIMITY = 50, 4

_STRIP_CHARS = "".join(set(string.punctuation) - set("@$")) + "«»„“”‘’¿¡…"
# Maps leetspeak characters to letters and removes separators.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", ".*_-")
_REPEATED_LETTER_PATTERN = "|".join(3 * letter for letter in string.ascii_lowercase)
_OBFUSCATION_PATTERN = rf"\pL[013457@$!*]+\pL|^[015@$]\pL{{2}}|^(?:\pL[._*-]){{2,}}\pL$|{_REPEATED_LETTER_PATTERN}"


def _to_numpy_mask(mask: pa.Array) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)


def _terms(vocab: pa.Array) -> tuple[pa.Array, list[pa.Array], np.ndarray]:
    """Return each word's normalized form, its stems, and whether it was obfuscated (e.g. `1d1ot` or `looooser`)."""
    words = pc.utf8_trim(pc.utf8_lower(vocab), _STRIP_CHARS)
    is_obfuscated = pc.match_substring_regex(words, _OBFUSCATION_PATTERN)
    deobfuscated = [
        re.sub(r"(.)\1{2,}", r"\1", word.translate(_LEETSPEAK_TABLE))
        for word in words.filter(is_obfuscated).to_pylist()
    ]
    words = pc.replace_with_mask(
        words, is_obfuscated, pa.array(deobfuscated, words.type)
    )
    stems = [
        pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, n), _STEM_MARKER, ""
        )
        for n in _STEM_LENGTHS
    ]
    return words, stems, _to_numpy_mask(is_obfuscated)


def _compute_term_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count occurrences by term, fold and context (a hash of the adjacent words; null in non-toxic documents).

    Within a document, each word counts once, and each stem counts once per distinct word with that stem.
    """
    for chunk in rebatch_by_text_size(batches):
        words = split_words(chunk["text"])
        normalized, stems, _ = _terms(words.vocabulary)
        term_arrays = [array.dictionary_encode() for array in (normalized, *stems)]
        doc_idx = np.repeat(np.arange(len(chunk)), words.counts)
        _, first_idx = np.unique(
            doc_idx << 32 | term_arrays[0].indices.to_numpy()[words.codes],
            return_index=True,
        )
        hashes = hash_strings(words.vocabulary)[words.codes]
        has_previous = ~run_starts(doc_idx)
        context_hashes = (
            np.roll(hashes, 1) * has_previous * HASH_MULTIPLIER
            + np.roll(hashes * has_previous, -1)
        )[first_idx].view(np.int64)
        contexts = pa.array(
            context_hashes, mask=chunk["label"].to_numpy()[doc_idx[first_idx]] == 0
        )
        for terms in term_arrays:
            codes = terms.indices.take(words.codes[first_idx])
            occurrences = pa.table(
                {
                    "term": codes,
                    "context": contexts,
                    "fold": chunk["fold"].take(doc_idx[first_idx]),
                }
            )
            counts = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([([], "count_all")])
            yield from counts.set_column(
                0, "term", terms.dictionary.take(counts["term"])
            ).to_batches()


@dataclass(frozen=True)
class Lexicon:
    """Learned `terms` and their confidence `tiers`. Row f of `tiers` holds out fold f; the last row uses all folds."""

    terms: pa.Array
    tiers: np.ndarray

    def _best_tiers(self, term_arrays: list[pa.Array]) -> np.ndarray:
        """Return each word's highest tier across `term_arrays`, for every row of `tiers`."""
        padded = np.pad(self.tiers, ((0, 0), (0, 1)))
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(len(self.terms)).to_numpy()
            for terms in term_arrays
        )
        return np.maximum.reduce([padded[:, idx] for idx in term_indices])

    def features(self, texts: pa.Array, folds: np.ndarray) -> np.ndarray:
        """Compute one row of `FEATURES` per text using out-of-fold tiers. Pass `FOLDS` as the fold for unseen texts."""
        words = split_words(texts)
        vocab = words.vocabulary
        doc_idx = np.repeat(np.arange(len(texts)), words.counts)
        normalized, stems, is_obfuscated = _terms(vocab)
        word_tiers, stem_tiers = (
            self._best_tiers(term_arrays)[folds[doc_idx], words.codes]
            for term_arrays in ([normalized], stems)
        )
        is_seed, is_pronoun = (
            _to_numpy_mask(pc.is_in(normalized, pa.array(terms)))[words.codes]
            for terms in (SEED_TERMS, SECOND_PERSON)
        )
        is_abusive = is_seed | (word_tiers == _SURE) | (stem_tiers == _SURE)

        def sum_per_doc(values: np.ndarray) -> np.ndarray:
            return np.diff(lengths_to_offsets(values)[words.bounds])

        def mean_per_doc(values: np.ndarray) -> np.ndarray:
            return sum_per_doc(values) / np.maximum(words.counts, 1)

        # Leave a gap between documents so that no window crosses a document boundary.
        positions = np.arange(len(doc_idx)) + _PEAK_SPAN * doc_idx
        abusive_pos = positions[is_abusive]
        pronoun_pos = positions[is_pronoun]
        peaks = np.zeros(len(texts))
        is_targeted = is_abusive.copy()
        np.maximum.at(
            peaks,
            doc_idx[is_abusive],
            np.searchsorted(abusive_pos, abusive_pos + _PEAK_SPAN)
            - np.arange(len(abusive_pos)),
        )
        window_start, window_end = np.searchsorted(
            pronoun_pos, [abusive_pos - _PROXIMITY, abusive_pos + _PROXIMITY + 1]
        )
        is_targeted[is_abusive] = window_start < window_end

        tier_masks = (
            tiers >= tier
            for tiers in (word_tiers, stem_tiers)
            for tier in (_SURE, _LIKELY)
        )
        lexicon_hits = (
            is_seed,
            *tier_masks,
            is_abusive,
            word_tiers + stem_tiers + 4 * is_abusive,
        )
        lengths = pc.utf8_length(vocab).to_numpy()
        is_all_caps = _to_numpy_mask(pc.utf8_is_upper(vocab)) & (lengths > 2)
        punctuation_counts = (
            lengths - pc.utf8_length(pc.utf8_trim(vocab, _STRIP_CHARS)).to_numpy()
        )
        exclamation_counts = pc.count_substring(vocab, "!").to_numpy()
        return np.column_stack(
            [
                *(
                    agg_fn(hits)
                    for agg_fn in (sum_per_doc, mean_per_doc)
                    for hits in lexicon_hits
                ),
                peaks,
                mean_per_doc(is_pronoun),
                mean_per_doc(is_targeted),
                *(
                    mean_per_doc(values[words.codes])
                    for values in (
                        is_all_caps,
                        punctuation_counts,
                        exclamation_counts,
                        is_obfuscated,
                    )
                ),
                words.counts,
            ]
        )


def learn_lexicon(examples: DataFrame, toxic_rate: float) -> Lexicon:
    """Learn the words and stems that occur predominantly in toxic `(text, label, fold)` rows.

    Toxic occurrences are counted by distinct context, so duplicates of a text do not mark its words as abusive.
    The `_LIKELY` tier requires two occurrences, and `_SURE` requires enough that the probability of all of them
    being toxic by chance is at most 1e-6.
    """
    term_stats = examples.mapInArrow(
        _compute_term_stats, "term string, context long, fold int, count_all long"
    )
    train_filters = [F.col("fold") != fold for fold in range(FOLDS + 1)]
    context_counts = term_stats.groupBy("term", "context").agg(
        F.array(
            *(
                F.sum(F.when(is_train, F.col("count_all")).otherwise(0))
                for is_train in train_filters
            )
        ).alias("docs")
    )
    doc_counts = [F.col("docs")[fold] for fold in range(FOLDS + 1)]
    is_clean = F.isnull("context")
    term_counts = context_counts.groupBy("term").agg(
        F.array(*(F.count_if(~is_clean & (count > 0)) for count in doc_counts)).alias(
            "toxic"
        ),
        F.array(
            *(F.sum(F.when(is_clean, count).otherwise(0)) for count in doc_counts)
        ).alias("clean"),
    )
    min_support = {_LIKELY: 2, _SURE: math.log(1e-6, toxic_rate)}

    def assign_tier(toxic: Column, clean: Column) -> Column:
        meets_tier = {
            tier: (toxic >= min_support[tier])
            & (toxic >= _MIN_PURITY[tier] * (toxic + clean))
            for tier in min_support
        }
        return (
            F.when(meets_tier[_SURE], _SURE)
            .when(meets_tier[_LIKELY], _LIKELY)
            .otherwise(0)
        )

    candidates = term_counts.filter(F.col("toxic")[FOLDS] >= min_support[_LIKELY])
    tiered_terms = candidates.withColumn(
        "tiers", F.zip_with("toxic", "clean", assign_tier)
    ).filter(F.array_max("tiers") > 0)
    terms = tiered_terms.select("term", "tiers").toArrow().sort_by("term")
    tiers = (
        pc.list_flatten(terms["tiers"])
        .to_numpy()
        .astype(np.int8)
        .reshape(-1, FOLDS + 1)
        .T
    )
    return Lexicon(terms["term"].combine_chunks(), tiers)
