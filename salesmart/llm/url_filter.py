"""Judging URLs by glob rules, all rules at once.

Every rule is a small automaton: one bit per state, a step to the next state on a
character, and a loop where a wildcard stands. The states of all rules are packed side by
side into 64-bit words (the Shift-And method), so reading one character advances every
rule with a shift and two masks. numpy does this for all URLs of a batch together.

Wildcards: ``?`` is one character but ``/``, ``*`` any run without ``/``, ``**`` any run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs that ``glob`` fits. ``name`` is what results report; a rule
    without one gives its verdict silently, and only where no named rule fits."""

    glob: str
    verdict: str
    name: str | None = None


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for ``host`` and all its subdomains, for paths that start with ``path``."""
    return Rule(f"*.{host}{path}**", verdict, host + path)


# Pages that hold no prose on any site.
SERVICE_PAGES = tuple(
    Rule(f"**/{part}/**", "block") for part in ("login", "logout", "cart", "checkout", "wp-admin", "cgi-bin")
)


class GlobAutomaton:
    """The packed automata of ``globs``; ``match`` runs them over many texts at once."""

    def __init__(self, globs: Sequence[str]):
        alphabet = sorted({ord(c) for glob in globs for c in glob if c not in "*?"} | {ord("/")})
        self.alphabet = np.array(alphabet, np.uint32)
        symbols = len(alphabet) + 1  # the last one stands for every other character
        slash = alphabet.index(ord("/"))
        starts, ends, steps, loops = [], [], [], []  # the last two: (state, symbols that take it)
        state = -1
        for glob in globs:
            state += 1
            starts.append(state)
            i = 0
            while i < len(glob):
                anything = np.ones(symbols, bool)
                if glob.startswith("**", i):
                    loops.append((state, anything))
                    i += 2
                    continue
                if glob[i] in "*?":
                    anything[slash] = False
                    if glob[i] == "*":
                        loops.append((state, anything))
                    else:
                        state += 1
                        steps.append((state, anything))
                else:
                    state += 1
                    only = np.zeros(symbols, bool)
                    only[alphabet.index(ord(glob[i]))] = True
                    steps.append((state, only))
                i += 1
            ends.append(state)
        self.words = state // 64 + 1
        self.step, self.loop = self._masks(steps, symbols), self._masks(loops, symbols)
        self.start = self._masks([(s, np.ones(1, bool)) for s in starts], 1)[0]
        self.ends = np.array(ends, np.int64)

    def _masks(self, moves: list, symbols: int) -> np.ndarray:
        masks = np.zeros((symbols, self.words), np.uint64)
        for state, taken in moves:
            masks[taken, state // 64] |= np.uint64(1 << state % 64)
        return masks

    def match(self, texts: Sequence[str]) -> np.ndarray:
        """A boolean matrix: whether text i as a whole fits glob j."""
        if not len(texts):
            return np.zeros((0, len(self.ends)), bool)
        lengths = np.array([len(t) for t in texts])
        order = np.argsort(-lengths, kind="stable")  # the texts still being read come first
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.searchsorted(self.alphabet, codes).clip(max=len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[at] == codes, at, len(self.alphabet))
        begins = (np.cumsum(lengths) - lengths)[order]
        reading = np.searchsorted(-lengths[order], -np.arange(lengths.max()), side="left")
        state = np.tile(self.start, (len(texts), 1))
        for position, rows in enumerate(reading):
            now = state[:rows]
            read = symbols[begins[:rows] + position]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:rows] = (moved & self.step[read]) | (now & self.loop[read])
        fits = np.empty((len(texts), len(self.ends)), bool)
        fits[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
        return fits


def url_host(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower
    case; empty without ``://`` or for null."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty where the host is."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def filter_urls(pages: DataFrame, rules: Sequence[Rule], url: str = "url", keep: Sequence[str] = ("page_id",),
                default: str = "allow") -> DataFrame:
    """One row per page: the ``keep`` columns, ``host``, ``path``, ``rule`` and ``verdict``.

    Rules are matched against ``.host/path``, so ``*.example.org/**`` covers example.org and
    its subdomains. The named rule with the longest name wins (the first of equals); pages
    that no named rule fits get the first fitting unnamed rule's verdict, else ``default``.
    Null, empty and malformed URLs have an empty host and path and so get ``default``.
    Repeated rows are judged each; columns outside ``keep`` are ignored.
    """
    rules = sorted(rules, key=lambda r: -len(r.name or ""))
    automaton = GlobAutomaton([r.glob for r in rules])
    names = np.array([r.name for r in rules] + [None], object)
    verdicts = np.array([r.verdict for r in rules] + [default], object)

    @F.pandas_udf("rule string, verdict string")
    def judge(address: pd.Series) -> pd.DataFrame:
        fits = automaton.match(address.tolist())
        first = np.where(fits.any(axis=1), fits.argmax(axis=1), len(rules))
        return pd.DataFrame({"rule": names[first], "verdict": verdicts[first]})

    parts = pages.select(*keep, url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = parts.withColumn("_judged", judge(F.concat(F.lit("."), "host", "path")))
    return judged.select(*keep, "host", "path", "_judged.rule", "_judged.verdict")
