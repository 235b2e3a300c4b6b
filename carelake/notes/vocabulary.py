"""Clinical vocabulary for the note jobs, and the shared step that explodes notes into rows of matched terms."""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode_outer,
    inline,
    left,
    length,
    lit,
    lower,
    struct,
)

from carelake.functions.phrases import is_word_character
from carelake.sources.tables import read_table
from carelake.sources.workspace import collect_bounded, create_small_dataframe

TEXT_COLUMN = "clinical_text"

# The vocabulary is compiled into regex patterns and broadcast, so a size limit is enforced.
MAX_TERMS = 200_000


class Term(NamedTuple):
    term_id: int
    kind: str
    concept: str
    phrase: str
    weight: float | None


@dataclass(frozen=True)
class Vocabulary:
    """An ordered collection of terms with lowercase phrases."""

    terms: Sequence[Term]

    @classmethod
    def from_table(cls, terms: DataFrame) -> "Vocabulary":
        rows = collect_bounded(terms.select(*Term._fields), MAX_TERMS, "clinical terms")
        sorted_rows = sorted(rows, key=lambda row: row.term_id)
        return cls(
            [Term(*row)._replace(phrase=row.phrase.lower()) for row in sorted_rows]
        )

    @property
    def version(self) -> str:
        """A content hash that changes whenever any term changes."""
        return hashlib.sha256(
            repr([tuple(term) for term in self.terms]).encode()
        ).hexdigest()[:12]

    @property
    def phrases(self) -> list[str]:
        return [term.phrase for term in self.terms]

    def of_kind(self, *kinds: str) -> "Vocabulary":
        return Vocabulary([term for term in self.terms if term.kind in kinds])

    def by_concept(self) -> dict[str, "Vocabulary"]:
        """Group terms by concept, with concepts in order of first appearance."""
        terms_by_concept = defaultdict(list)
        for term in self.terms:
            terms_by_concept[term.concept].append(term)
        return {
            concept: Vocabulary(terms) for concept, terms in terms_by_concept.items()
        }

    def concept_table(self, spark: SparkSession) -> DataFrame:
        """Return a broadcast lookup by ``concept`` of ``list_order``, max ``weight`` and distinct ``phrases`` count."""
        rows = []
        for order, (concept, concept_vocabulary) in enumerate(
            self.by_concept().items()
        ):
            weight = max(
                (
                    term.weight
                    for term in concept_vocabulary.terms
                    if term.weight is not None
                ),
                default=None,
            )
            rows.append((concept, order, weight, len(set(concept_vocabulary.phrases))))
        return broadcast(
            create_small_dataframe(
                spark,
                rows,
                "concept string, list_order int, weight double, phrases int",
            )
        )

    def implied_terms(self) -> Iterator[tuple[str, Term]]:
        """Yield ``(phrase, term)`` for every term that matches the full phrase or a whole-word prefix of it.

        Phrase extraction returns only the longest match at each offset; this recovers the shorter matches.
        """
        terms_by_phrase = defaultdict(list)
        for term in self.terms:
            terms_by_phrase[term.phrase].append(term)
        for phrase in terms_by_phrase:
            for end in range(1, len(phrase) + 1):
                if end == len(phrase) or not is_word_character(phrase[end]):
                    yield from (
                        (phrase, term) for term in terms_by_phrase.get(phrase[:end], ())
                    )


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.from_table(read_table(spark, data_dir, "clinical_terms"))


def note_metadata_columns(notes: DataFrame) -> list[str]:
    """Return all column names except the note text. Text-mining steps pass these columns through."""
    return [name for name in notes.columns if name != TEXT_COLUMN]


def explode_term_matches(
    notes: DataFrame, vocabulary: Vocabulary, match_columns: Sequence[str]
) -> DataFrame:
    """Explode ``extract_phrases`` columns into one row per term match. An empty array yields a row with null terms.

    Adds the source column name as ``search``, the term's ``kind``, ``concept`` and ``phrase``, and the matched text as
    ``written``. The note text is dropped before the single shuffle, and later aggregations by note need no further shuffle.
    """
    passthrough_columns = [
        name for name in note_metadata_columns(notes) if name not in match_columns
    ]
    term_rows = sorted(
        {
            (longest, term.kind, term.concept, term.phrase)
            for longest, term in vocabulary.implied_terms()
        }
    )
    terms = create_small_dataframe(
        notes.sparkSession,
        term_rows,
        "longest string, kind string, concept string, phrase string",
    )
    search_results = array(
        *(
            struct(lit(name).alias("search"), col(name).alias("found"))
            for name in match_columns
        )
    )
    return (
        notes.drop(TEXT_COLUMN)
        .repartition("note_id")
        .select(*passthrough_columns, inline(search_results))
        .select(*passthrough_columns, "search", explode_outer("found").alias("match"))
        .join(broadcast(terms), lower("match") == col("longest"), "left")
        .select(
            *passthrough_columns,
            "search",
            "kind",
            "concept",
            "phrase",
            left("match", length("phrase")).alias("written"),
        )
    )
