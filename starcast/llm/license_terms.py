"""Licence definitions used by the scanner, and an evaluator for SPDX licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from enum import IntEnum
from typing import NamedTuple


class LicenseTerms(IntEnum):
    """Categories of reuse terms, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    UNKNOWN = 5
    RESERVED = 6


class License(NamedTuple):
    """A family of licences.

    Attributes:
        identifiers: regular expression matching its lowercase SPDX identifiers, excluding the version.
        names: names used to refer to it in prose.
        notices: identifying phrases from the licence text or its standard header.
    """

    label: str
    terms: LicenseTerms
    identifiers: str | None
    names: Sequence[str] = ()
    notices: Sequence[str] = ()


def _creative_commons(code: str, name: str, terms: LicenseTerms) -> License:
    return License(
        code,
        terms,
        code,
        [code, f"Creative Commons {name}", f"creativecommons.org/licenses/{code[3:]}"],
    )


# Identifiers come from the SPDX licence list; names and notices are quoted from the licence texts.
LICENSES = (
    License(
        "cc0",
        LicenseTerms.PUBLIC_DOMAIN,
        "cc0",
        ["CC0 1.0", "CC0 License", "Creative Commons Zero"],
    ),
    License(
        "unlicense",
        LicenseTerms.PUBLIC_DOMAIN,
        "unlicense",
        ["The Unlicense"],
        ["This is free and unencumbered software"],
    ),
    License(
        "public-domain",
        LicenseTerms.PUBLIC_DOMAIN,
        "pddl|cc-pddc",
        notices=["released into the public domain", "dedicated to the public domain"],
    ),
    License(
        "mit",
        LicenseTerms.PERMISSIVE,
        "mit",
        ["MIT License"],
        ["Permission is hereby granted, free of charge, to any person"],
    ),
    License(
        "apache",
        LicenseTerms.PERMISSIVE,
        "apache",
        ["Apache License"],
        ["apache.org/licenses/LICENSE-2.0"],
    ),
    License(
        "bsd",
        LicenseTerms.PERMISSIVE,
        "0bsd|bsd",
        ["BSD License", "BSD 2-Clause", "BSD 3-Clause"],
        [
            "Redistribution and use in source and binary forms, with or without modification"
        ],
    ),
    License(
        "isc",
        LicenseTerms.PERMISSIVE,
        "isc",
        ["ISC License"],
        [
            "Permission to use, copy, modify, and/or distribute this software for any purpose"
        ],
    ),
    License("zlib", LicenseTerms.PERMISSIVE, "zlib", ["zlib License"]),
    License("boost", LicenseTerms.PERMISSIVE, "bsl", ["Boost Software License"]),
    License(
        "mpl",
        LicenseTerms.WEAK_COPYLEFT,
        "mpl",
        ["Mozilla Public License"],
        ["mozilla.org/MPL/2.0"],
    ),
    License("epl", LicenseTerms.WEAK_COPYLEFT, "epl", ["Eclipse Public License"]),
    License(
        "cddl",
        LicenseTerms.WEAK_COPYLEFT,
        "cddl",
        ["Common Development and Distribution License"],
    ),
    License(
        "lgpl",
        LicenseTerms.WEAK_COPYLEFT,
        "lgpl",
        [
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
        ],
    ),
    License(
        "gpl", LicenseTerms.COPYLEFT, "gpl", ["GNU General Public License", "GNU GPL"]
    ),
    License(
        "agpl",
        LicenseTerms.COPYLEFT,
        "agpl",
        ["GNU Affero General Public License", "GNU AGPL"],
    ),
    License("gfdl", LicenseTerms.COPYLEFT, "gfdl", ["GNU Free Documentation License"]),
    License("eupl", LicenseTerms.COPYLEFT, "eupl", ["European Union Public License"]),
    License("odbl", LicenseTerms.COPYLEFT, "odbl", ["Open Database License"]),
    _creative_commons("cc-by", "Attribution", LicenseTerms.PERMISSIVE),
    _creative_commons("cc-by-sa", "Attribution-ShareAlike", LicenseTerms.COPYLEFT),
    _creative_commons("cc-by-nc", "Attribution-NonCommercial", LicenseTerms.RESTRICTED),
    _creative_commons("cc-by-nd", "Attribution-NoDerivatives", LicenseTerms.RESTRICTED),
    _creative_commons(
        "cc-by-nc-sa", "Attribution-NonCommercial-ShareAlike", LicenseTerms.RESTRICTED
    ),
    _creative_commons(
        "cc-by-nc-nd",
        "Attribution-NonCommercial-NoDerivatives",
        LicenseTerms.RESTRICTED,
    ),
    License("busl", LicenseTerms.RESTRICTED, "busl", ["Business Source License"]),
    License("sspl", LicenseTerms.RESTRICTED, "sspl", ["Server Side Public License"]),
    License(
        "all-rights-reserved",
        LicenseTerms.RESERVED,
        None,
        notices=["All rights reserved"],
    ),
)
UNKNOWN = License("unknown", LicenseTerms.UNKNOWN, None)

# Prefixes of SPDX exceptions that allow linking to copyleft code without inheriting its licence.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "font-exception",
    "gcc-exception",
    "linux-syscall-note",
)

_VERSION = r"(?:-?v?\d[a-z0-9.-]*)?\+?"
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class Expression(NamedTuple):
    """An evaluated expression: its effective ``terms``, all licence ``labels`` and the number of tokens consumed."""

    terms: LicenseTerms
    labels: list[str]
    n_tokens: int


class _Operand(NamedTuple):
    """An operand stack entry. ``name`` holds the identifier until an operator or parentheses are applied."""

    terms: LicenseTerms
    labels: frozenset[str]
    name: str | None = None


class ExpressionParser:
    """Evaluates case-insensitive licence expressions using the shunting-yard algorithm.

    ``WITH`` has the highest precedence and ``OR`` the lowest. ``OR`` takes the less restrictive terms, ``AND``
    the more restrictive, and a linking exception downgrades copyleft to weak copyleft. Licences are matched by
    identifier, and also by label if they define ``names``. Anything else resolves to ``unknown``.
    """

    def __init__(self, licenses: Sequence[License] = LICENSES):
        self._known = [
            (re.compile(f"(?:{license_.identifiers}){_VERSION}"), license_)
            for license_ in licenses
            if license_.identifiers
        ]
        self._labelled = {
            license_.label.lower(): license_ for license_ in licenses if license_.names
        }

    def evaluate(self, tokens: Iterable[str]) -> Expression:
        """Evaluate the leading expression in ``tokens``, stopping at the first token that cannot continue it.

        Raises ``ValueError`` if the expression is empty, is missing an operand or parenthesis, or misuses ``WITH``.
        """
        operands = []
        operators = []
        expects_operand = True
        depth = 0
        n_tokens = 0
        for token in map(str.lower, tokens):
            if expects_operand and token == "(":
                operators.append(token)
                depth += 1
            elif expects_operand and token != ")" and token not in _PRECEDENCE:
                operands.append(self._identified(token))
                expects_operand = False
            elif not expects_operand and token in _PRECEDENCE:
                _apply_operators(operands, operators, _PRECEDENCE[token])
                operators.append(token)
                expects_operand = True
            elif not expects_operand and token == ")" and depth:
                _apply_operators(operands, operators)
                operators.pop()
                operands.append(operands.pop()._replace(name=None))
                depth -= 1
            else:
                break
            n_tokens += 1
        if expects_operand or depth:
            raise ValueError("The expression lacks an operand or a closing bracket")
        _apply_operators(operands, operators)
        return Expression(operands[0].terms, sorted(operands[0].labels), n_tokens)

    def _identified(self, name: str) -> _Operand:
        matches = (
            license_ for pattern, license_ in self._known if pattern.fullmatch(name)
        )
        resolved = self._labelled.get(name) or next(matches, UNKNOWN)
        return _Operand(resolved.terms, frozenset([resolved.label]), name)


def _apply_operators(
    operands: list[_Operand], operators: list[str], min_precedence: int = 1
) -> None:
    """Pop and apply operators with at least ``min_precedence``, stopping at an opening parenthesis."""
    while operators and _PRECEDENCE.get(operators[-1], 0) >= min_precedence:
        operator = operators.pop()
        right = operands.pop()
        left = operands.pop()
        if operator != "with":
            combine = min if operator == "or" else max
            operands.append(
                _Operand(combine(left.terms, right.terms), left.labels | right.labels)
            )
        elif left.name and right.name:
            weakens_copyleft = (
                left.terms == LicenseTerms.COPYLEFT
                and right.name.startswith(LINKING_EXCEPTIONS)
            )
            operands.append(
                _Operand(
                    LicenseTerms.WEAK_COPYLEFT if weakens_copyleft else left.terms,
                    left.labels,
                )
            )
        else:
            raise ValueError("WITH must stand between one licence and one exception")
