"""Test the glob automaton against regular expressions, and classification of synthetic URLs."""

import random
import re

import pyarrow as pa

from eventlake.llm.queries import SITES
from eventlake.llm.url_filter import (
    classify_urls,
    build_site_rules,
    build_blocklist_rules,
)
from eventlake.llm.wildcards import GlobAutomaton, escape_glob
from tests.building import rows
from tests.llm.texts import sort_rows, make_pages_df


def as_regex(glob: str) -> re.Pattern:
    def translate(text: str, char_class: str) -> str:
        return "".join(
            {"*": f"{char_class}*", "?": char_class}.get(char, re.escape(char))
            for char in text
        )

    host, slash, path = glob.partition("/")
    return re.compile(translate(host, "[^/]") + slash + translate(path, "."), re.DOTALL)


def test_finds_first_matching_pattern_across_machine_word_boundaries():
    rng = random.Random(0)
    globs = ["".join(rng.choices("aabé👍/*?", k=rng.randint(4, 9))) for _ in range(300)]
    globs += ["", "b" * 200 + "*a"]
    texts = ["".join(rng.choices("abé👍/\n", k=rng.randrange(9))) for _ in range(3000)]
    texts += ["b" * 199 + "a", "b" * 300 + "a"]
    patterns = list(map(as_regex, globs))
    expected = [
        next(
            (
                index
                for index, pattern in enumerate(patterns)
                if pattern.fullmatch(text)
            ),
            -1,
        )
        for text in texts
    ]
    assert (
        GlobAutomaton(globs).first_match(pa.array(["cut", *texts])[1:]).tolist()
        == expected
    )
    assert len(set(expected)) > 30
    assert GlobAutomaton(globs[-1:]).first_match(pa.array(texts[-2:])).tolist() == [
        -1,
        0,
    ]


def test_escaped_wildcards_match_literally():
    automaton = GlobAutomaton([escape_glob("a*?\\")])
    assert automaton.first_match(pa.array(["a*?\\", "abc\\"])).tolist() == [0, -1]


def test_longest_matching_site_rule_takes_precedence(spark):
    long_path = "/fr/" + "x" * 20_000
    cases = [
        (
            "HTTP://A.Example.COM/en/X?q#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        (
            "://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://É.org/a.net/es/\n://b", "É.org", "/a.net/es/\n://b", None, "allow"),
        ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
        (f"http://net{long_path}", "net", long_path, "net/fr/", "block"),
        ("http://casino.example", "casino.example", "", "*casino*", "block"),
        ("http://a.example/casino", "a.example", "/casino", None, "allow"),
        *((url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)),
    ]
    page_ids = [*range(len(cases) - 2), None, None]
    pages_df = make_pages_df(
        spark, [(page_id, case[0]) for page_id, case in zip(page_ids, cases)]
    )
    classified_df = classify_urls(
        pages_df, [*build_site_rules(SITES), *build_blocklist_rules()]
    )
    assert rows(classified_df) == sort_rows(
        (page_id, *case[1:]) for page_id, case in zip(page_ids, cases)
    )


def test_handles_empty_input_or_rule_list(spark):
    assert classify_urls(make_pages_df(spark, []), build_site_rules(SITES)).isEmpty()
    classified_df = classify_urls(
        make_pages_df(spark, [(1, "http://a.example/")]), [], otherwise="block"
    )
    assert rows(classified_df, "rule", "verdict") == [(None, "block")]
