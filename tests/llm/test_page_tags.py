"""Tags of web pages are read to their own end."""

import numpy as np
import pytest

from stationflow.llm import pages

TREE = pages.grow(np.array(pages.LABELLED_BLOCKS, float))


@pytest.mark.parametrize("page, text", [
    ("<article><p>one <svg/> two</p><p>three</p></article>", "one two\nthree"),
    ("<article><p>one <svg><path d='M0'/></svg> two</p></article>", "one two"),
    ("<article><p title=don't>one</p><p>it's two</p></article>", "one\nit's two"),
    ("<article><p title=\"a > b\">one</p><p title = 'c > d'>two</p></article>", "one\ntwo"),
])
def test_text_after_unusual_tags_is_kept(page, text):
    assert pages.main_text(page, TREE) == text


def test_an_unclosed_tag_takes_time_in_proportion():
    assert pages.main_text("<article><p>one</p><p " + "a=\"b\" " * 50_000, TREE).startswith("one")
