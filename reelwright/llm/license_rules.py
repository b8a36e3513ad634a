"""Signature rules for licence detection, loaded in order from ``data/license_rules.txt``."""

from importlib import resources
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule whose ``pattern`` is a regex matching whole words separated by single spaces.

    The pattern only runs on texts containing the word ``keyword``, so every match must include it.
    """

    label: str | None
    keyword: str
    pattern: str
    priority: int
    confidence: float
    base: bool = False


# (priority, confidence) for the rules in each section of the rules file.
RULE_SECTIONS = {
    "denial": (6, 0.0),
    "identifier": (5, 1.0),
    "wording": (4, 0.95),
    "address": (4, 0.9),
    "version": (3, 0.85),
    "name": (2, 0.7),
    "base": (1, 0.6),
    "hint": (0, 0.3),
}


def parse_rules(text: str) -> list[LicenseRule]:
    """Parse ``[section]`` headers and ``label keyword pattern`` lines; ``-`` means no label."""
    rules = []
    for line in map(str.strip, text.splitlines()):
        if line.startswith("["):
            section = line.strip("[]")
        elif line and not line.startswith("#"):
            label, keyword, pattern = line.split(maxsplit=2)
            label = None if label == "-" else label
            rules.append(
                LicenseRule(
                    label, keyword, pattern, *RULE_SECTIONS[section], section == "base"
                )
            )
    return rules


LICENSE_RULES = parse_rules(
    (resources.files(__package__) / "data/license_rules.txt").read_text("utf-8")
)
