import random
import re
import textwrap
from collections import Counter
from hashlib import sha256
from importlib.metadata import files
from itertools import combinations
from pathlib import Path

import pytest

from followgraph.llm.licence_texts import ALL_RIGHTS_RESERVED, FULL_TEXTS
from followgraph.llm.licences import read_licences, scan_licences
from followgraph.sources.tables import literal_table
from tests.llm.made_up import (
    collect_row_counts,
    create_corpus_df,
    make_doc_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import final_plan

MIT = FULL_TEXTS["MIT"]
REWORDED_BSD = FULL_TEXTS["BSD-3-Clause"].replace("holder", "owner").replace("2.", "*")

# Each case is (text, licence matching the whole text, all licences it contains). Copyright holders are fictional.
CASES = [
    (
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Ada Example\r\n\r\n{MIT.upper()}",
        "MIT",
        ["MIT"],
    ),
    (
        "// "
        + MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " &\n// ")
        .replace('"', "“"),
        "MIT",
        ["MIT"],
    ),
    (MIT.replace("or copyright holders", "or\ncopyright holders"), "MIT", ["MIT"]),
    (
        f"© Example\nAll rights reserved.\n{REWORDED_BSD}",
        "BSD-3-Clause",
        ["BSD-3-Clause"],
    ),
    (MIT.replace("without restriction", "with restriction"), None, []),
    (f"{generate_text(1)}\n\n{MIT}\n\n{generate_text(2)}", None, ["MIT"]),
    (
        f"Licensed under CC BY-NC 4.0.\n{generate_text(1)}\nAll rights reserved.",
        None,
        ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
    ),
    (
        "This work is licensed under the GNU General Public License, version 3.",
        "GPL-3.0",
        ["GPL-3.0"],
    ),
    ("This is not released under the MIT License.", None, []),
    ("Copyright 2031 Ada Example", None, []),
]


def test_matches_cosmetic_variants_but_not_altered_terms(small):
    result = scan_licences(
        create_corpus_df(small, make_doc_rows(case[0] for case in CASES))
    ).orderBy("doc_id")
    assert [(row.text_licence, row.licences) for row in result.collect()] == [
        case[1:] for case in CASES
    ]
    assert "BroadcastHashJoin" in final_plan(result) and "Python" not in final_plan(
        result
    )


def _read_package_licence(package):
    return next(path.read_text() for path in files(package) if path.name == "LICENSE")


def _read_system_licence(name):
    if not (path := Path("/usr/share/common-licenses", name)).exists():
        pytest.skip("This system keeps no licence texts.")
    return path.read_text()


def _rewrap_text(text, width):
    """Rewrap paragraphs to ``width``. Copyright lines and headings keep their line breaks, as in real licence files."""
    wrapper = textwrap.TextWrapper(
        width, break_long_words=False, break_on_hyphens=False
    )
    parts = (
        part if "Copyright " in part else wrapper.fill(" ".join(part.split()))
        for part in text.split("\n\n")
    )
    return "\n\n".join(parts)


def _assert_licences_detected(spark, cases):
    result = (
        scan_licences(create_corpus_df(spark, make_doc_rows(case[0] for case in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text_licence, row.licences) for row in result] == [
        case[1:] for case in cases
    ]


def test_detects_real_short_licence_when_reformatted_or_embedded(small):
    original = _read_package_licence("pytest")
    terms = original[original.index("Permission") :]
    assert terms.count("\n\n") == 2
    standalone = [
        original,
        " ".join(original.split()),
        f"Copyright (c) 2020 A. {' '.join(terms.split())}",
        f"Copyright Ada Q. Example and contributors. All rights reserved.\n\n{terms}",
        *(_rewrap_text(original, width) for width in range(20, 90)),
    ]
    embedded = [
        f"# Tool\n\n{generate_text(1)}\n\n## Licence\n\n{terms}\n## Thanks\n{generate_text(2)}",
        f"/*\n{textwrap.indent(original, ' * ', lambda _: True)} */\nint main() {{}}",
        f"Copyright 2020 A. Not for commercial use.\n{terms}",
        "All rights\n" * 100_000 + original,
    ]
    altered = [
        original.replace("free of charge", "for a fee"),
        f"{original.strip()} It shall be used for good.",
        original[:-30],
    ]
    case_groups = (
        (standalone, "MIT", ["MIT"]),
        (embedded, None, ["MIT"]),
        (altered, None, []),
    )
    _assert_licences_detected(
        small, [(text, *expected) for texts, *expected in case_groups for text in texts]
    )


def test_detects_real_long_licences_unless_terms_are_altered(small):
    cases = []
    for name in (
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.3",
        "GPL-2",
        "GPL-3",
        "LGPL-2.1",
        "LGPL-3",
        "MPL-2.0",
    ):
        text = _read_system_licence(name)
        licence = name if "." in name else f"{name}.0"
        without_appendix = "".join(text.partition("END OF TERMS AND CONDITIONS")[:2])
        for variant in (
            text,
            without_appendix,
            _rewrap_text(text, 61),
            _rewrap_text(text, 9999).replace("\n", "\r\n"),
        ):
            cases.append((variant, licence, [licence]))
        cases.append(
            (f"{generate_text(1)}\n{text}\n{generate_text(2)}", None, [licence])
        )
        cases.append((re.sub(r" not\b", "", without_appendix), None, []))
    header = textwrap.indent(
        _read_system_licence("Apache-2.0").partition("[name of copyright owner]")[2],
        "#",
    )
    _assert_licences_detected(
        small,
        [
            *cases,
            (
                f"#!/bin/sh\n# Copyright 2031 Ada Example{header}exit 0",
                None,
                ["Apache-2.0"],
            ),
        ],
    )


def test_detects_licence_with_holder_name_in_terms(small):
    original = _read_system_licence("BSD")
    cases = [
        (text, "BSD-3-Clause", ["BSD-3-Clause"])
        for text in (original, _rewrap_text(original, 30), " ".join(original.split()))
    ]
    _assert_licences_detected(
        small, [*cases, (original.replace("IN NO EVENT", "IN ANY EVENT"), None, [])]
    )


def test_detected_licences_match_brute_force_over_line_ranges(small):
    def generate_document(seed):
        rng = random.Random(seed)
        parts = (
            rng.choice(licence_terms)[rng.choice([0, 0, 1]) :]
            for _ in range(rng.randint(1, 4))
        )
        return "".join(
            word + rng.choice([" ", ", ", "\n", ".\n\n"])
            for part in parts
            for word in part
        )

    licence_terms = [words(seed, size) for seed in range(4) for size in (6, 7, 12)]
    name_by_text = {"".join(terms): f"L{i:02}" for i, terms in enumerate(licence_terms)}
    texts = [*map(generate_document, range(300))]
    licences = literal_table(
        small,
        [(name, text) for text, name in name_by_text.items()],
        "licence string, text string",
    )
    for row in scan_licences(
        create_corpus_df(small, make_doc_rows(texts)), licences
    ).collect():
        lines = [re.sub(r"\W", "", line) for line in texts[row.doc_id].split("\n")]
        spans = {
            "".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        assert row.licences == sorted(
            name_by_text[span] for span in spans & name_by_text.keys()
        )
        assert row[1:3] == (
            sha256("".join(lines).encode()).hexdigest(),
            name_by_text.get("".join(lines)),
        )


@pytest.mark.parametrize(
    ("line", "whole"),
    [("word", None), ("GNU General Public License for it", None), ("©", "MIT")],
)
def test_detects_licence_among_many_short_or_licence_like_lines(small, line, whole):
    padding = f"{line}\n" * (500_000 // len(line))
    result = scan_licences(
        create_corpus_df(
            small, make_doc_rows([f"{padding}{_rewrap_text(MIT, 20)}\n{padding}"])
        )
    )
    assert result.select("text_licence", "licences").collect() == [(whole, ["MIT"])]


def test_matches_licences_from_directory_without_broadcast(large, tmp_path):
    for name, text in {
        "Own-1": "Use it.\nShare it.",
        "Own-2": "use it, share it",
        "Blank": "--\n",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    nulls = literal_table(
        large, [(None, "one"), ("Null", None)], "licence string, text string"
    )
    rows = make_doc_rows(["USE IT! SHARE IT!"]) + make_edge_case_rows()
    result = scan_licences(
        create_corpus_df(large, rows), read_licences(large, str(tmp_path)).union(nulls)
    )
    expected = Counter(
        (doc_id, "Own-1" if doc_id == 0 else None, doc_id == 0) for doc_id, _, _ in rows
    )
    assert (
        collect_row_counts(result, "doc_id", "text_licence", "has_licence") == expected
    )
    assert "ShuffledHashJoin" in final_plan(result)


def test_handles_empty_corpus_or_licence_table(small):
    assert not scan_licences(create_corpus_df(small, [])).collect()
    empty_licences = literal_table(small, [], "licence string, text string")
    assert collect_row_counts(
        scan_licences(create_corpus_df(small, make_doc_rows([MIT])), empty_licences),
        "has_licence",
    ) == {(False,): 1}
