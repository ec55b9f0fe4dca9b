"""Main text of pages made up for the test: broken markup, telling class names, and stories beside teasers."""

import time

import pytest

from kerbside.llm.extraction import page_blocks

STORY = "The river rose by two metres in a single night."


@pytest.mark.parametrize("page, text", [
    ("<p>unclosed <a href='", "unclosed"),
    ("<p>3 < 4 and 5 > 2", "3 < 4 and 5 > 2"),
    ("<p>one<!-- > two", "one"),
    (f"<article class='ad-free'><p>{STORY}</p></article>", STORY),
    (f"<article class='ad'><p>Buy now</p></article><article><p>{STORY}</p></article>", STORY),
    (f"<main><p>{STORY}</p><article><p>A teaser</p></article></main>", f"{STORY} A teaser"),
    (f"<main><p>By us</p><article><p>{STORY}</p></article></main>", STORY),
])
def test_main_text(page, text):
    assert " ".join(block for block, _ in page_blocks(page)) == text


def test_unfinished_tags_take_linear_time():
    start = time.perf_counter()
    page_blocks("<p>" + "<a href=x " * 100_000)
    assert time.perf_counter() - start < 5
