"""Comments and notices with names of their own go; wrappers named for their state stay. The pages are made up."""

import pytest

from chronoline.llm.main_text import main_text

STORY = "<h1>Title</h1><p>" + "A sentence of the article itself. " * 6 + "</p>"
KEPT = "Title\n" + " ".join(["A sentence of the article itself."] * 6)
EXTRA = "<p>" + "Something that a reader wrote below the article. " * 3 + "</p>"


@pytest.mark.parametrize("name", ["post-comments", "comments-section", "user_comments", "cookie-bar", "reader-comments-list"])
@pytest.mark.parametrize("page", ["<article>{story}{extra}</article>", "<div>{story}</div>{extra}"])
def test_named_parts_are_dropped(name, page):
    extra = f'<div class="box {name}">{EXTRA}</div>'
    assert main_text(page.format(story=STORY, extra=extra)) == KEPT


@pytest.mark.parametrize("name", ["has-comments", "no-cookies", "comments-open"])
def test_wrappers_named_for_their_state_stay(name):
    assert main_text(f'<div class="{name}">{STORY}</div>') == KEPT
    assert main_text(f'<article><div class="{name}">{STORY}</div></article>') == KEPT
