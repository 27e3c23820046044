"""Detect licence mentions and declarations in text, along with their positions and terms.

Texts are tokenized into words so that matching ignores case, punctuation, comment markers and line breaks.
An Aho-Corasick automaton then finds all names, notices, SPDX tags and manifest licence fields in a single pass.
The expression after each tag or field is parsed with its punctuation intact, as are names joined in prose by
"and", "or" or "with". No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_max,
    coalesce,
    col,
    flatten,
    get,
    lit,
    map_from_arrays,
    sort_array,
    transform,
    zeroifnull,
)

from starcast.llm.frames import (
    Batches,
    Columns,
    batch_to_columns,
    isolate_columns,
    map_batches,
    restore_columns,
    extend_schema,
    text_chunks,
)
from starcast.llm.license_terms import (
    LICENSES,
    UNKNOWN,
    ExpressionParser,
    License,
    LicenseTerms,
)
from starcast.llm.text import Words

# Confidence, by kind of finding, that the licence applies to the text rather than just being mentioned in it.
CONFIDENCE = {
    "tag": 1.0,
    "field": 0.9,
    "notice": 0.9,
    "statement": 0.7,
    "name": 0.6,
    "broken_tag": 0.3,
}

_SPDX_TAG = "spdx license identifier"
_FIELDS = ("license", "license expression")
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_AFTER_TAG = re.compile(rb"""["']?[ \t]*[:=][ \t]*["']?""")
_AFTER_VALUE = re.compile(rb"""[ \t]*(?:["'\r\n]|\Z)""")
_TOKEN = re.compile(rb"[ \t]*([()]|[0-9a-z]+(?:[.:-][0-9a-z]+)*+\+?)")

# Filler allowed around an operator in prose: mid-sentence punctuation, version numbers and a few common words.
_FILLER_WORDS = rb"version|only|or\s+later|international|licen[cs]e|under|the|terms|of|at\s+your\s+option"
_FILLER = rb"""(?:[\s,()"'*#/+-]|v?\d+(?:\.\d+)*|(?:%s)\b)*+""" % _FILLER_WORDS
_OPERATOR = re.compile(rb"%s(?:and/)?(and|or)\b%s" % (_FILLER, _FILLER))
_EXCEPTION = re.compile(rb"%swith\b%s([a-z]++)[\s-]++exception\b" % (_FILLER, _FILLER))

_FINDINGS_TYPE = (
    "array<struct<kind: string, phrase: string, labels: array<string>, terms: string, "
    "word: long, start: long, end: long, in_tag: boolean>>"
)


class _Finding(NamedTuple):
    kind: str
    phrase: str
    labels: list[str]
    terms: str
    word: int = 0
    start: int = 0
    end: int = 0
    in_tag: bool = False


def scan_licenses(docs: DataFrame, licenses: Sequence[License] = LICENSES) -> DataFrame:
    """Scan ``text`` for licences and add ``n_words``, ``findings``, ``labels``, ``terms`` and ``score`` columns.

    A word is a run of ASCII letters, digits and non-ASCII characters. ``findings`` lists all matches in text order,
    including overlaps. Each has a ``kind`` (see ``CONFIDENCE``), the lowercased ``phrase`` or tag expression, its
    ``labels`` and ``terms``, the zero-based index of its first ``word``, ``start`` and ``end`` offsets in UTF-8
    bytes, and an ``in_tag`` flag. A tag whose expression cannot be parsed has ``unknown`` terms.
    A field such as ``"license": "MIT OR Apache-2.0"`` is parsed like a tag, but to avoid false positives in prose,
    its entire value must be an expression of known licences. A statement such as "the MIT License or the GNU GPL,
    version 2" is evaluated as an expression of the names in it. Those names are also listed, with ``in_tag`` set.

    At the document level, ``labels`` holds the sorted distinct labels of all findings, ``score`` their maximum
    confidence, and ``terms`` the lowercase name of their strictest ``LicenseTerms``. Findings marked ``in_tag`` do
    not contribute to ``terms``, and "all rights reserved" applies only if no licence is found.

    Null or empty texts get no words, no findings, null terms and a score of 0. Very long texts are scanned whole,
    using about ten times their size in memory. Rows are scanned independently, so duplicates are kept and get
    identical results. Empty input gives empty output. Other columns are preserved unless one of the five added
    columns has the same name.
    """
    input_df = isolate_columns(docs, "text")

    def scan_batches(batches: Batches) -> Iterator[Columns]:
        scanner = _LicenseScanner(licenses)
        for chunk in text_chunks(batches):
            words = Words.of(chunk["text"], lower=True, in_word=_is_alphanumeric)
            yield {
                **batch_to_columns(chunk),
                "n_words": np.diff(words.offsets),
                "findings": scanner.findings(words),
            }

    scanned = map_batches(
        input_df,
        scan_batches,
        extend_schema(input_df, f"n_words long, findings {_FINDINGS_TYPE}"),
    )
    confidence = map_from_arrays(lit(list(CONFIDENCE)), lit(list(CONFIDENCE.values())))
    summaries = {
        "labels": sort_array(array_distinct(flatten("findings.labels"))),
        "terms": _strictest_terms(
            F.filter("findings", lambda finding: ~finding["in_tag"])["terms"]
        ),
        "score": zeroifnull(
            array_max(transform("findings.kind", lambda kind: confidence[kind]))
        ),
    }
    return restore_columns(
        scanned.withColumns(summaries), docs, "n_words", "findings", *summaries
    )


def filter_by_license(
    docs: DataFrame,
    max_terms: LicenseTerms = LicenseTerms.PERMISSIVE,
    keep_unmarked: bool = True,
) -> DataFrame:
    """Return unmodified rows with terms no stricter than ``max_terms``, plus rows with no terms if ``keep_unmarked``."""
    is_allowed = col("terms").isin(
        [_name(terms) for terms in LicenseTerms if terms <= max_terms]
    )
    return restore_columns(
        scan_licenses(isolate_columns(docs, "text")).filter(
            coalesce(is_allowed, lit(keep_unmarked))
        ),
        docs,
    )


def _name(terms: LicenseTerms) -> str:
    return terms.name.lower()


def _strictest_terms(names: Column) -> Column:
    priority = [
        *sorted(set(LicenseTerms) - {LicenseTerms.RESERVED}, reverse=True),
        LicenseTerms.RESERVED,
    ]
    return get(array_intersect(lit([_name(terms) for terms in priority]), names), 0)


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in lowercased text that belong to words."""
    return (
        ((data >= ord("0")) & (data <= ord("9")))
        | ((data >= ord("a")) & (data <= ord("z")))
        | (data >= 0x80)
    )


class _LicenseScanner:
    """Matches licence phrases in single-spaced words (one character per byte) and parses tag expressions."""

    def __init__(self, licenses: Sequence[License]):
        self._parser = ExpressionParser(licenses)
        self._automaton = ahocorasick.Automaton()
        self._add(_SPDX_TAG, "tag", UNKNOWN)
        for field in _FIELDS:
            self._add(field, "field", UNKNOWN)
        for license_ in licenses:
            for kind, phrases in (
                ("name", license_.names),
                ("notice", license_.notices),
            ):
                for phrase in phrases:
                    self._add(phrase, kind, license_)
        self._automaton.make_automaton()

    def _add(self, phrase: str, kind: str, license_: License) -> None:
        words = _WORD.findall(phrase.encode().lower())
        for spelling in (
            words,
            [b"licence" if word == b"license" else word for word in words],
        ):
            joined = b" ".join(spelling)
            finding = _Finding(
                kind, joined.decode(), [license_.label], _name(license_.terms)
            )
            self._automaton.add_word(
                f" {joined.decode('latin-1')} ", (len(words), finding)
            )

    def findings(self, words: Words) -> list[list[_Finding]]:
        """Return the findings for each text."""
        spaced = words.single_spaced()
        findings_by_text = [[] for _ in words.offsets[1:]]
        for match_end, (n_words, finding) in self._automaton.iter(
            " " + str(spaced.data, "latin-1")
        ):
            last_word = int(spaced.ends.searchsorted(match_end - 1))
            first_word = last_word + 1 - n_words
            text_idx = words.offsets.searchsorted(last_word, "right") - 1
            word_idx = int(first_word - words.offsets[text_idx])
            text_start = words.text_starts[text_idx]
            if word_idx >= 0:
                start, end = int(words.starts[first_word] - text_start), int(
                    words.ends[last_word] - text_start
                )
                findings_by_text[text_idx].append(
                    finding._replace(word=word_idx, start=start, end=end)
                )
        texts = (
            words.data[start:end].data for start, end in pairwise(words.text_starts)
        )
        return [
            self._interpreted(findings, text) if findings else findings
            for findings, text in zip(findings_by_text, texts)
        ]

    def _interpreted(
        self, findings: list[_Finding], text: memoryview
    ) -> list[_Finding]:
        """Parse the tags in one text's findings and insert each statement before the names it contains."""
        findings = list(self._with_tags_read(findings, text))
        statements = {
            span.start: self._statement(span, tokens)
            for span, tokens in _group_license_names(findings, text)
            if tokens[1:]
        }
        result, statement_end = [], 0
        for finding in findings:
            if statement := statements.pop(finding.start, None):
                result.append(statement)
                statement_end = statement.end
            result.append(
                finding._replace(in_tag=True)
                if finding.end <= statement_end
                else finding
            )
        return result

    def _statement(self, span: _Finding, tokens: list[str]) -> _Finding:
        terms, labels, _ = self._parser.evaluate(tokens)
        return span._replace(
            kind="statement", phrase=" ".join(tokens), labels=labels, terms=_name(terms)
        )

    def _with_tags_read(
        self, findings: list[_Finding], text: memoryview
    ) -> Iterator[_Finding]:
        """Yield one text's findings in order, with tag and field expressions parsed.

        Each expression stops before the next finding of the same kind, which keeps parsing linear.
        """
        findings = [
            finding
            for finding in findings
            if finding.kind != "field" or _AFTER_TAG.match(text, finding.end)
        ]
        findings.sort(key=lambda finding: (finding.start, finding.end))
        starts = {
            kind: [finding.start for finding in findings if finding.kind == kind]
            for kind in ("tag", "field")
        }
        limits = {
            kind: iter([*offsets[1:], len(text)]) for kind, offsets in starts.items()
        }
        tag_end = 0
        for finding in findings:
            in_tag = finding.start < tag_end
            if finding.kind not in limits:
                yield finding._replace(in_tag=in_tag)
                continue
            tag = self._read_tag(finding, text[: next(limits[finding.kind])])
            if tag and (
                finding.kind == "tag" or (not in_tag and _is_declaration(tag, text))
            ):
                tag_end = tag.end
                yield tag

    def _read_tag(self, tag: _Finding, text: memoryview) -> _Finding | None:
        """Parse the expression after a tag. Return None for prose, where no colon or equals sign follows."""
        if not (separator := _AFTER_TAG.match(text, tag.end)):
            return None
        try:
            expression = self._parser.evaluate(
                token[1].decode()
                for token in _tokenize_expression(text, separator.end())
            )
        except ValueError:
            return tag._replace(kind="broken_tag")
        end = next(
            islice(
                _tokenize_expression(text, separator.end()),
                expression.n_tokens - 1,
                None,
            )
        ).end()
        phrase = str(text[separator.end() : end], "ascii").strip()
        return tag._replace(
            phrase=phrase,
            labels=expression.labels,
            terms=_name(expression.terms),
            end=end,
        )


def _group_license_names(
    findings: list[_Finding], text: memoryview
) -> list[tuple[_Finding, list[str]]]:
    """Group consecutive licence names that are joined by operators.

    Return each group's first finding, extended to the end of the group, along with its expression tokens.
    """
    longest_by_start = {
        name.start: name for name in findings if name.kind == "name" and not name.in_tag
    }
    groups = []
    for name in longest_by_start.values():
        span, tokens = name, []
        if groups and (
            operator := _OPERATOR.fullmatch(text, groups[-1][0].end, name.start)
        ):
            span, tokens = groups.pop()
            tokens.append(operator[1].decode())
        tokens += name.labels
        if exception := _EXCEPTION.match(text, name.end):
            tokens += ["with", f"{exception[1].decode()}-exception"]
        groups.append(
            (span._replace(end=exception.end() if exception else name.end), tokens)
        )
    return groups


def _is_declaration(field: _Finding, text: memoryview) -> bool:
    """Return whether a parsed field contains only known licences and ends at a quote or the end of the line."""
    return (
        UNKNOWN.label not in field.labels
        and _AFTER_VALUE.match(text, field.end) is not None
    )


def _tokenize_expression(text: memoryview, start: int) -> Iterator[re.Match]:
    """Yield identifiers, operators and parentheses from ``start``, stopping at an invalid character or line end."""
    while token := _TOKEN.match(text, start):
        yield token
        start = token.end()
