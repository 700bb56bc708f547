"""Wrapped and altered licenses in texts made up for the test."""

import textwrap

import pytest

from tillroll.llm.license_notices import notices_in
from tillroll.llm.license_texts import NOTICES


@pytest.mark.parametrize("name", NOTICES)
@pytest.mark.parametrize("mark", ["", "# ", " * "])
def test_wrapped_licenses(name, mark):
    for notice in NOTICES[name]:
        wrapped = textwrap.wrap(" ".join(notice.split()), 60)
        text = "\n".join(["some code", *[mark + line for line in wrapped], "", "more code here"])
        (line, said, license, _, differences, exact), = notices_in(text)
        assert (line, license, differences, exact) == (1, name, [], True)
        assert said.count("\n") == len(wrapped) - 1


def test_changed_clause_far_down_is_not_exact():
    text = "\n".join(textwrap.wrap(NOTICES["MIT"][1].replace("OR OTHER DEALINGS", "OR EVIL DEALINGS"), 70))
    (_, _, license, _, differences, exact), = notices_in(text)
    assert (license, differences, exact) == ("MIT", ["-other", "+evil"], False)


def test_opening_line_alone_names_the_license():
    (_, _, license, _, differences, exact), = notices_in("Permission is hereby granted, free of charge, to any person obtaining a copy")
    assert license == "MIT" and differences and not exact


def test_one_line_may_hold_several_notices():
    text = "Licensed under the Apache License, Version 2.0. Some words between. " + " ".join(NOTICES["MIT"][1].split())
    text += " More words. SPDX-License-Identifier: GPL-3.0 and no license of ours."
    assert [(line, name, exact) for line, _, name, _, _, exact in notices_in(text)] == [
        (0, "Apache-2.0", True), (0, "MIT", True), (0, "GPL-3.0", True)]


def test_a_line_without_a_known_notice_is_reported_once():
    assert [found[:3] for found in notices_in("a\nNo license and no permission here\nb")] == [(1, "No license and no permission here", None)]
