"""Generate synthetic training pages with known main content by wrapping corpus text in random HTML layouts.

A crawl sample covers only its own templates. These pages add menus, notices, sidebars, forms and comment threads in
varied arrangements, with semantic, random or missing class names, so that the labeller also learns from context.
"""

import html
import random

from martsmith.llm.html_blocks import ADVERT_WORDS, CONTENT_WORDS, BOILERPLATE_WORDS

_NEUTRAL_WORDS = (
    "box col container grid inner item layout page row wrap wrapper".split()
)
_COMMENT_SECTION_WORDS = "comments discussion replies".split()
_LIST_TAG_PAIRS = [
    ("ul", "li"),
    ("ol", "li"),
    ("table", "td"),
    ("dl", "dd"),
    ("figure", "figcaption"),
]
_ARTICLE_CONTAINERS = [
    ("article", []),
    ("article", CONTENT_WORDS),
    ("main", []),
    ("div", CONTENT_WORDS),
]


class LayoutGenerator:
    def __init__(self, words: list[str], seed: int):
        self.words = words
        self.random = random.Random(seed)

    def page(self) -> tuple[str, set[str]]:
        """Generate a page and return its HTML along with the texts of its article blocks."""
        self.article: set[str] = set()
        self.named = self.random.random() < 0.8
        main_html = self._furniture(1) + (
            self._story() if self.random.random() < 0.95 else ""
        )
        main_html += self._thread() * (self.random.random() < 0.4) + self._furniture(1)
        if self.named and self.random.random() < 0.3:
            main_html = self._wrap(
                main_html, self.random.choice(["main", "div"]), ["content", "main"]
            )
        page_html = self._furniture(3) + self._neutral(main_html) + self._furniture(3)
        return self._neutral(page_html), self.article

    def _prose(self, min_words: int, max_words: int) -> str:
        num_words = round(min_words * (max_words / min_words) ** self.random.random())
        start = self.random.randrange(len(self.words))
        return " ".join(
            self.words[(start + offset) % len(self.words)]
            for offset in range(num_words)
        )

    def _block(
        self, tag: str, min_words: int, max_words: int, kept: bool = False
    ) -> str:
        text = self._prose(min_words, max_words)
        if kept:
            self.article.add(text)
        words = html.escape(text).split(" ")
        if len(words) > 5 and self.random.random() < 0.15:
            words[2] = f'<a href="/">{words[2]}</a>'
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _wrap(self, inner_html: str, tag: str, class_names: list[str]) -> str:
        random_class = "".join(self.random.choices("bcdfgkmpqvxz", k=4))
        classes = [self.random.choice(class_names)] if class_names else []
        classes += [self.random.choice([random_class, *_NEUTRAL_WORDS])] * (
            self.random.random() < 0.4
        )
        return f'<{tag} class="{" ".join(classes)}">{inner_html}</{tag}>'

    def _neutral(self, inner_html: str) -> str:
        for _ in range(self.random.choice([0, 0, 0, 1, 1, 2, 4])):
            inner_html = self._wrap(
                inner_html, self.random.choice(["div", "div", "section"]), []
            )
        return inner_html

    def _story(self) -> str:
        choice = self.random.choice
        title = self._block(choice(["h1", "h1", "h2"]), 1, 14, kept=True) * (
            self.random.random() < 0.85
        )
        paragraph_tag = choice(["p", "p", "p", "div"])
        body = ""
        for _ in range(choice([1, 2, 3, 4, 6, 9, 14, 22])):
            random_value = self.random.random()
            if random_value < 0.08:
                list_tag, item_tag = choice(_LIST_TAG_PAIRS)
                items = "".join(
                    self._block(item_tag, 1, 25, kept=True)
                    for _ in range(choice([1, 3, 5]))
                )
                body += f"<{list_tag}>{items}</{list_tag}>"
            elif random_value < 0.2:
                body += self._block(
                    choice(["h2", "h3", "h4", "blockquote", "pre"]), 1, 30, kept=True
                )
            elif random_value < 0.27 and self.named:
                body += self._furniture(1)
            body += self._block(
                paragraph_tag, *choice([(1, 20), (15, 300), (15, 300)]), kept=True
            )
            if self.named and self.random.random() < 0.06:
                body += self._wrap(
                    html.escape(self._prose(1, 60)),
                    choice(["span", "ins", "a"]),
                    ADVERT_WORDS,
                )
        if not self.named:
            return self._wrap(title + body, choice(["div", "section", "td"]), [])
        if self.random.random() < 0.2:
            title = self._wrap(title, "header", [])
        body = (
            self._wrap(body, "div", CONTENT_WORDS)
            if self.random.random() < 0.3
            else self._neutral(body)
        )
        body += self._thread() * (self.random.random() < 0.15)
        return self._wrap(title + body, *choice(_ARTICLE_CONTAINERS))

    def _links(self) -> str:
        links = [
            f'<a href="/">{html.escape(self._prose(1, 6))}</a>'
            for _ in range(self.random.randint(2, 8))
        ]
        return self.random.choice(
            [
                f"<ul><li>{'<li>'.join(links)}</ul>",
                " | ".join(links),
                f"<p>{'<p>'.join(links)}",
            ]
        )

    def _furniture(self, max_elements: int) -> str:
        return "".join(
            self._fitting() for _ in range(self.random.randint(0, max_elements))
        )

    def _fitting(self) -> str:
        choice = self.random.choice
        max_words = 150 if self.named else 14
        builders = [
            self._links,
            lambda: html.escape(self._prose(2, max_words)),
            lambda: self._block("p", 2, max_words)
            + self._block("p", 2, max_words) * choice([0, 1]),
            lambda: self._block(choice(["h1", "h2", "h3", "h4"]), 1, 5) + self._links(),
        ]
        if not self.named:
            return self._wrap(choice([self._links, *builders])(), "div", [])
        if self.random.random() < 0.1:
            return self._wrap(
                self._block(choice(["label", "p"]), 1, 30)
                + self._block("button", 1, 3),
                "form",
                [],
            )
        inner_html = self._neutral(
            choice(builders)() + choice(builders)() * choice([0, 0, 1])
        )
        tag = choice(
            [
                "nav",
                "aside",
                "footer",
                "header",
                "menu",
                "dialog",
                "div",
                "div",
                "div",
                "div",
                "div",
                "section",
            ]
        )
        if tag == "header":
            inner_html = self._links() + self._block(
                choice(["div", "h1", "p"]), 1, 8
            ) * choice([0, 1])
        class_names = (
            BOILERPLATE_WORDS
            if tag in ("div", "section")
            else choice([[], BOILERPLATE_WORDS])
        )
        return self._wrap(
            (
                self._wrap(inner_html, "div", CONTENT_WORDS)
                if self.random.random() < 0.1
                else inner_html
            ),
            tag,
            class_names,
        )

    def _thread(self) -> str:
        if not self.named:
            return ""
        choice = self.random.choice
        tag = choice(["div", "li", "article"])
        class_names = choice([[], ["comment"], ["reply"]])
        posts = "".join(
            self._wrap(
                self._block("div", 1, 3) * choice([0, 1]) + self._block("p", 3, 150),
                tag,
                class_names,
            )
            for _ in range(self.random.randint(1, 6))
        )
        heading = self._block(choice(["h2", "h3"]), 1, 3) * choice([0, 1])
        return self._wrap(
            heading + posts, choice(["div", "section", "ol"]), _COMMENT_SECTION_WORDS
        )
