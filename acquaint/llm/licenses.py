"""Detect licence notices using a positional inverted index of their rarest words.

Each template is indexed by its words with the highest inverse document frequency (IDF) across
templates. When a text contains an indexed word, each posting votes for the position at which its
template would start. A position with at least two votes is a candidate, which must also contain
the template's key phrases. The scan is a single DataFrame expression per row, with no Python UDFs
or shuffles.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acquaint.arguments import require_share
from acquaint.llm.expressions import ascii_lower, let, sanitize_text, with_struct_fields
from acquaint.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches non-alphanumeric ASCII characters, assuming A-Z has already been lowercased.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Each template is indexed by this many words or a third of its words, whichever is greater.
MIN_RARE_WORDS = 2

# Maximum number of words a notice may extend beyond the span predicted by its votes.
POSITION_TOLERANCE = 6

# A vote is encoded as template * STRIDE + SHIFT + start. SHIFT keeps negative start positions
# within their template's range.
STRIDE = 1 << 33
SHIFT = STRIDE // 2


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    least_coverage: float = 0.7,
) -> DataFrame:
    """Scan each full ``text`` and append ``n_words``, ``notices``, ``labels`` and ``score``.

    Each notice contains its template's ``label`` and ``wording``, a zero-based ``start_word``, the
    IDF-weighted ``coverage`` of the template's words, and ``is_verbatim``. All verbatim matches
    are reported, including overlapping ones. ``labels`` is deduplicated and sorted, and ``score``
    is the maximum coverage, or 0 if there are no notices.

    Null text is treated as empty and has no notices. Rows are processed independently, including
    duplicates. Other columns pass through unless overwritten by an output column. Empty input
    returns an empty DataFrame.
    """
    require_share(least_coverage=least_coverage)
    index = _TemplateIndex(templates)

    def build_summary(words: Column, notices: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            notices.alias("notices"),
            F.sort_array(F.array_distinct(notices["label"])).alias("labels"),
            F.coalesce(F.array_max(notices["coverage"]), F.lit(0.0)).alias("score"),
        )

    def scan_words(words: Column) -> Column:
        candidates = F.transform(
            index.agreed_votes(words), lambda vote: index.notice(words, vote)
        )
        matches = F.filter(
            candidates, lambda notice: notice["coverage"] >= least_coverage
        )
        return let(
            let(matches, _deduplicate_notices),
            lambda notices: build_summary(words, notices),
        )

    words = F.array_remove(
        F.split(let(sanitize_text(), ascii_lower), SEPARATOR_PATTERN), ""
    )
    return with_struct_fields(docs, let(words, scan_words))


def normalize_wording(text: str) -> str:
    """Tokenise a template or phrase the same way as scanned text and join the words with spaces."""
    lowered = text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    return re.sub(SEPARATOR_PATTERN, " ", lowered).strip(" ")


class _TemplateIndex:
    """Inverted index and template metadata, embedded in the query plan as literals."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        templates = list(
            {(t.label, normalize_wording(t.text)): t for t in templates}.values()
        )
        template_words = [
            normalize_wording(template.text).split(" ") for template in templates
        ]
        if min(map(len, template_words), default=0) < MIN_RARE_WORDS:
            raise ValueError(
                f"give at least one template, of {MIN_RARE_WORDS} words or more"
            )
        doc_freq = Counter(word for words in template_words for word in set(words))
        idf = {
            word: math.log(1 + len(template_words) / count)
            for word, count in doc_freq.items()
        }

        postings = defaultdict(list)
        for template_id, words in enumerate(template_words):
            ranked_words = sorted(
                enumerate(words), key=lambda item: (-idf[item[1]], -len(item[1]))
            )
            for position, word in ranked_words[: max(MIN_RARE_WORDS, len(words) // 3)]:
                postings[word].append(template_id * STRIDE + SHIFT - position)
        self._rare_words = list(postings)
        self._postings = F.map_from_arrays(
            F.lit(self._rare_words), F.lit([*postings.values()])
        )
        self._templates = F.array(
            *(_build_template_struct(template, idf) for template in templates)
        )

    def agreed_votes(self, words: Column) -> Column:
        """Return the distinct votes cast by at least two indexed words, in ascending order."""

        def get_word_votes(word: Column, position: Column) -> Column:
            postings = F.try_element_at(self._postings, word)
            return F.when(
                word.isin(self._rare_words),
                F.transform(postings, lambda p: p + position),
            )

        def filter_repeated(votes: Column) -> Column:
            return F.filter(votes, lambda vote, i: vote == F.get(votes, i + 1))

        votes = F.flatten(F.array_compact(F.transform(words, get_word_votes)))
        return F.array_distinct(let(F.sort_array(votes), filter_repeated))

    def notice(self, words: Column, vote: Column) -> Column:
        """Build the notice for a vote, or return null if its window is missing a key phrase."""
        template = F.get(self._templates, F.floor(vote / STRIDE).cast("int"))
        start = (vote % STRIDE - SHIFT).cast("int")
        length = F.size(template["words"])
        start_word = F.greatest(start, F.lit(0))
        window_start = F.greatest(start - POSITION_TOLERANCE, F.lit(0))
        is_verbatim = (start >= 0) & (
            F.slice(words, start_word + 1, length) == template["words"]
        )

        def match_window(window: Column) -> Column:
            window_text = F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" "))
            matched_weights = F.zip_with(
                template["words"],
                template["shares"],
                lambda word, weight: F.when(
                    F.array_contains(window, word), weight
                ).otherwise(0.0),
            )
            coverage = F.aggregate(
                matched_weights, F.lit(0.0), lambda acc, weight: acc + weight
            )
            return F.when(
                F.forall(
                    template["phrases"], lambda phrase: window_text.contains(phrase)
                ),
                F.struct(
                    template["label"].alias("label"),
                    F.array_join(template["words"], " ").alias("wording"),
                    start_word.cast("long").alias("start_word"),
                    F.round(coverage, 6).alias("coverage"),
                    is_verbatim.alias("is_verbatim"),
                ),
            )

        return let(
            F.slice(
                words,
                window_start + 1,
                start + length + POSITION_TOLERANCE - window_start,
            ),
            match_window,
        )


def _build_template_struct(template: LicenseTemplate, idf: dict[str, float]) -> Column:
    words = normalize_wording(template.text).split(" ")
    total_idf = sum(idf[word] for word in words)
    phrases = [
        f" {normalize_wording(phrase)} "
        for phrase in template.key_phrases or [template.text]
    ]
    return F.struct(
        F.lit(template.label).alias("label"),
        F.lit(words).alias("words"),
        F.lit([idf[word] / total_idf for word in words]).alias("shares"),
        F.lit(phrases).alias("phrases"),
    )


def _deduplicate_notices(notices: Column) -> Column:
    """Drop duplicates caused by an inserted word splitting a notice's votes across two positions."""

    def should_keep(notice: Column, i: Column) -> Column:
        previous = F.get(notices, i - 1)
        is_same_template = (previous["wording"] == notice["wording"]) & (
            previous["label"] == notice["label"]
        )
        is_within_tolerance = (
            notice["start_word"] - previous["start_word"] <= POSITION_TOLERANCE
        )
        return (
            notice["is_verbatim"] | (i == 0) | ~(is_same_template & is_within_tolerance)
        )

    return F.filter(notices, should_keep)
