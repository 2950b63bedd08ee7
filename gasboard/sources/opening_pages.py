"""Build a session's next HTTP call from its landing page, inside the task running the session.

The load step parses the same pages with Spark expressions, in ``functions.pages``. A live session
cannot wait for a Spark job, so link and form state extraction are also implemented here.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from gasboard.functions.markup import unescape_attribute, unescape_text
from gasboard.functions.pages import STATE_INPUTS

_TABLE_TAGS = ("table", "tr", "td", "th")


class OpeningPage(HTMLParser):
    """Parse a page into the first value for each input ID, and its links as ``(href, text)``."""

    def __init__(self, text: str):
        super().__init__()
        self.inputs, self.links = {}, []
        self._open_text, self._in_first_cell = None, False
        # Bypass the parser's entity decoding, so entities are decoded exactly as in the load step.
        self.feed(text.replace("&", "&amp;"))
        self.close()
        self.links = [
            (href, unescape_text(link_text)) for href, link_text in self.links
        ]

    def handle_starttag(self, tag, attrs):
        attributes = {
            name: value and unescape_attribute(value) for name, value in reversed(attrs)
        }
        if tag == "input":
            self.inputs.setdefault(attributes.get("id"), attributes.get("value"))
        elif tag == "a":
            self.links.append([attributes.get("href"), ""])
            self._open_text, self._in_first_cell = "", True
        elif tag in _TABLE_TAGS:
            self._in_first_cell = False

    def handle_endtag(self, tag):
        if tag == "a" and self._open_text is not None:
            self.links[-1][1], self._open_text = self._open_text, None
        elif tag in _TABLE_TAGS:
            self._in_first_cell = False

    def handle_data(self, data):
        if self._open_text is not None:
            self._open_text += data
            # A link with no closing tag ends at the end of its table cell.
            if self._in_first_cell:
                self.links[-1][1] = self._open_text


def follow_posting(call: dict, page: str) -> dict | None:
    """Fill the URL's ``{seq}`` from the first link matching the ``day`` and ``cycle`` hints."""
    day = call["hints"]["day"]
    cycle = call["hints"].get("cycle")
    for href, text in OpeningPage(page).links:
        _, has_day, after_day = text.partition("\n")[0].partition(day)
        if has_day and cycle is not None and cycle in after_day:
            seq_match = re.search("[0-9]+", href or "")
            return seq_match and call | {
                "url": call["url"].replace("{seq}", seq_match[0])
            }
    return None


def echo_form_state(call: dict, page: str) -> dict | None:
    """Add the page's hidden state inputs to the form data, or return None if any is missing."""
    inputs = OpeningPage(page).inputs
    if not inputs.keys() >= STATE_INPUTS.keys():
        return None
    state = {name: inputs[name] for name in STATE_INPUTS if inputs[name] is not None}
    return call | {"form": state | call["form"]}
