"""URL filtering: host and path rules, and glob rules run as one bit-parallel automaton.

Every glob owns a run of bits, one per character. The Shift-And step moves all
rules forward by one character of the URL at once; a star keeps its bit set. The
masks take as many 64-bit words as the rules need, and all URLs of a batch
advance together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revue.operators.resources import check_bounded

ALLOW, BLOCK = "allow", "block"
PORT = re.compile(r":[0-9]*$")


@dataclass(frozen=True)
class SiteRule:
    """Verdict for a host, its subdomains and the paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


# Words that block a URL where they stand alone between separators: gambling, adult pages, and pirated or fake goods.
BLOCKED_WORDS = (
    "casino", "casinos", "poker", "gambling", "betting", "sportsbook", "jackpot", "lottery", "porn", "porno", "xxx", "escorts", "viagra", "torrent", "torrents",
    "warez",
)
# Globs over canonical URLs: log-ins, shop and search pages, endless calendars, downloads, media and advertisements.
BLOCKED_GLOBS = (
    *[glob for word in BLOCKED_WORDS for glob in (word, f"{word}^*", f"*^{word}^*", f"*^{word}")],
    "*/login^*", "*/login", "*/signin^*", "*/signin", "*/signup^*", "*/signup", "*/register^*", "*/register", "*/logout^*", "*/logout",
    "*/wp-admin/*", "*/cart/*", "*/checkout/*", "*/basket/*", "*/search/*", "*/calendar/????/*", "*/tag/*/page/*", "*/cgi-bin/*",
    "*.zip", "*.exe", "*.iso", "*.dmg", "*.tar.gz", "*.jpg", "*.jpeg", "*.png", "*.gif", "*.mp3", "*.mp4", "*.avi", "ads.*", "*.ads.*", "*/ads/*",
)
MAX_GLOBS = 20_000
SEPARATORS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def read_globs(table: DataFrame, column: str = "glob") -> tuple[str, ...]:
    """The distinct globs of a rule table in order, checked to be few enough to ship with tasks; null and empty ones are skipped."""
    globs = table.filter(F.col(column) != "").select(column).distinct()
    return tuple(sorted(r[0] for r in check_bounded(globs, "globs", MAX_GLOBS).collect()))


def canonical_url(host: str, path: str) -> str:
    """Host and path as one text that is the same for every way to write them.

    Percent codes are decoded, letters are in lower case; the user, port and last dot of the
    host are gone, and so are empty, ``.`` and ``..`` segments of the path.
    """
    host = PORT.sub("", unquote(host).rpartition("@")[2]).rstrip(".")
    *folders, page = unquote(path).split("/")
    kept: list[str] = []
    for folder in [*folders, page] if page in (".", "..") else folders:
        if folder == "..":
            del kept[-1:]
        elif folder not in ("", "."):
            kept.append(folder)
    page = "" if page in (".", "..") else page
    return "/".join([host, *kept, page]).lower() if path else host.lower()


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A to Z in lower case; empty where there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """Path from the host's end up to ``?``, ``#`` or the end; empty where there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[SiteRule]) -> Column:
    """Number of the longest rule that fits, the first of equals; null where none does."""
    order = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))
    fits = [((host == rules[i].host) | host.endswith("." + rules[i].host)) & path.startswith(rules[i].path) for i in order]
    return F.coalesce(*[F.when(f, i) for f, i in zip(fits, order)], F.lit(None).cast("int"))


class GlobAutomaton:
    """Glob patterns over whole strings: ``*`` any run, ``?`` any one character, ``^`` one ASCII character
    that is no letter or digit, the rest itself."""

    def __init__(self, globs: Sequence[str]):
        # One state before the first character and one after each; runs of stars are one star.
        places: list[tuple[int, str]] = []
        starts, ends, stars, at = [], [], [], 0
        for glob in globs:
            starts.append(at)
            for c in glob:
                if c == "*":
                    stars.append(at)
                else:
                    at += 1
                    places.append((at, c))
            ends.append(at)
            at += 1
        self.words = max(1, -(-at // 64))
        self.start, self.loops = self._mask(starts), self._mask(stars)
        self.ends = [self._mask([e]) for e in ends]
        any_one = [p for p, c in places if c == "?"]
        separators = [p for p, c in places if c == "^"]
        characters = sorted({c for _, c in places if c not in "?^"} | set(SEPARATORS if separators else ""))
        self.points = np.array([ord(c) for c in characters], dtype=np.uint32)
        self.masks = np.stack([
            self._mask(any_one + (separators if c in SEPARATORS else []) + [p for p, own in places if own == c != "^"]) for c in characters
        ] + [self._mask(any_one)])

    def _mask(self, bits: Sequence[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        for b in bits:
            mask[b // 64] |= np.uint64(1) << np.uint64(b % 64)
        return mask

    def first_match(self, strings: Sequence[str]) -> np.ndarray:
        """Number of the first pattern that fits each string, or -1."""
        lengths = np.array([len(s) for s in strings], dtype=np.int64)
        order = np.argsort(-lengths, kind="stable")  # those still running come first
        points = np.frombuffer("".join(strings[i] for i in order).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letter = np.full(len(points), len(self.points))
        if len(self.points):
            near = np.minimum(np.searchsorted(self.points, points), len(self.points) - 1)
            letter = np.where(self.points[near] == points, near, letter)
        lengths = lengths[order]
        begins = np.cumsum(lengths) - lengths
        state = np.repeat(self.start[None], len(strings), axis=0)
        running = len(strings)
        for i in range(int(lengths[0]) if len(lengths) else 0):
            while running and lengths[running - 1] <= i:
                running -= 1
            now = state[:running]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:running] = (moved & self.masks[letter[begins[:running] + i]]) | (now & self.loops)
        found = np.full(len(strings), -1)
        for k in range(len(self.ends) - 1, -1, -1):
            found[order[(state & self.ends[k]).any(axis=1)]] = k
        return found


def first_glob(host: Column, path: Column, globs: Sequence[str]) -> Column:
    """The first glob that fits the whole canonical URL, or null; a null host or path fits none."""
    @F.pandas_udf("string")
    def match(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        automaton = GlobAutomaton(globs)
        names = np.array([*globs, None], dtype=object)
        for hosts, paths in batches:
            missing = hosts.isna() | paths.isna()
            found = automaton.first_match([canonical_url(h, p) for h, p in zip(hosts.fillna(""), paths.fillna(""))])
            yield pd.Series(np.where(missing, None, names[found]), dtype=object)

    return match(host, path) if globs else F.lit(None).cast("string")


def judge(pages: DataFrame, rules: Sequence[SiteRule], globs: Sequence[str] = BLOCKED_GLOBS, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``glob`` and ``verdict`` of each row's URL; columns of these names are replaced.

    The longest fitting site rule decides; else the URL is blocked if a glob
    fits its canonical form, and allowed otherwise. A null URL or
    one without ``://`` has an empty host and path and is allowed.
    """
    parts = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    number = longest_rule(F.col("host"), F.col("path"), rules)
    found = parts.withColumns({"rule": number, "glob": first_glob(F.col("host"), F.col("path"), globs)})
    names, verdicts = F.array(*[F.lit(r.name) for r in rules]), F.array(*[F.lit(r.verdict) for r in rules])
    return found.withColumns({
        "rule": F.get(names, F.col("rule")) if rules else F.lit(None).cast("string"),
        "verdict": F.coalesce(
            F.get(verdicts, F.col("rule")) if rules else F.lit(None).cast("string"),
            F.when(F.col("glob").isNotNull(), BLOCK).otherwise(ALLOW),
        ),
    })
