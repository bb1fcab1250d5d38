"""Synthetic training pages for the extraction model: random layouts of filler text with the main text annotated.

Only corpus pages with clean semantic markup can be labeled automatically. These layouts cover the other cases: sections
identifiable only by class or id, or only by structure and position, and articles whose own parts have misleading names.
"""

from __future__ import annotations

from random import Random
from string import ascii_lowercase

# Words commonly used in class and id attributes for each type of page section.
_CLASS_WORDS_BY_SECTION = {
    "content": "article body content entry main post prose story text",
    "navigation": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination tabs toolbar topbar",
    "frame": "bottom colophon contentinfo copyright foot footer head header legal masthead top",
    "sidebar": "aside complementary popular rail recommended related side sidebar teaser trending widget",
    "advert": "ad ads adsense advert advertisement advertising adverts banner promo promotion sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "comment": "comment comments discussion feedback replies reply respond responses thread",
    "action": "byline form login meta newsletter search share sharing signup social subscribe tags",
}
_CLASS_NAME_TEMPLATES = "post-{} site-{} page-{} user-{} {}-box {}-list {}-area {}-wrapper {}-container {}Block {}_2".split()

# Purely presentational CSS classes.
_STYLE_CLASSES = (
    "lead intro note caption highlight dropcap small large muted center clearfix text-left text-right align-top "
    "align-bottom margin-top margin-bottom padding-top padding-bottom border-top border-bottom side-by-side"
).split()

_WANTED = ' data-main-text="yes"'
_UNWANTED = ' data-main-text="no"'


def practice_page(seed: int) -> str:
    return _PageGenerator(seed).page()


class _PageGenerator(Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.tag_share, self.name_share = self.choice(
            [(1, 0.5), (0.8, 1), (0, 1), (0, 0.7), (0.3, 0.3), (0, 0)]
        )

    def page(self) -> str:
        if self.chance(0.08):
            return self.some(0.5, self.menu) + self.article()
        main_column = self.some(0.3, self.menu, self.advert) + self.article()
        has_article_tag = main_column.endswith("</article>")
        main_column += self.some(
            0.35,
            lambda: self.comments(anonymous=has_article_tag),
            self.links,
            self.form,
        )
        if self.chance(0.5):
            main_column = self.part("main", "content", main_column)
        columns = self.sample(
            [main_column, self.some(0.6, self.sidebar), self.some(0.2, self.advert)], 3
        )
        if self.chance(0.1):
            columns = [
                "<table><tr>",
                *(f"<td>{column}</td>" for column in columns),
                "</tr></table>",
            ]
        top = self.some(0.5, self.masthead, self.menu, self.notice, self.advert)
        bottom = self.some(0.2, self.notice, self.form, self.links) + self.some(
            0.85, self.footer
        )
        return self.wrapped(top + self.wrapped("".join(columns)) + bottom)

    def article(self) -> str:
        tag = self.choice(["p"] * 8 + ["div", ""])
        mean_words = self.choice([8, 25, 60, 60, 150])
        blocks, phrase_prob = [], self.choice([0, 0.1, 0.4])
        for _ in range(self.choice([1, 1, 2, 3, 4, 6, 9, 14])):
            text = (
                self.prose(mean_words)
                + self.some(0.15, self.link)
                + self.some(0.1, lambda: self.prose(mean_words))
            )
            text += self.some(phrase_prob, self.phrase, self.inline_aside)
            blocks.append(
                f"<{tag}{self.own_name()}>{text}</{tag}>" if tag else f"{text}<br><br>"
            )
            blocks.append(
                self.some(0.25, self.illustration) + self.some(0.08, self.interruption)
            )
        if self.chance(0.3):
            section_size = self.choice([2, 4, 6])
            section_prob = self.choice([0.5, 1])
            sections = (
                "".join(blocks[i : i + section_size])
                for i in range(0, len(blocks), section_size)
            )
            blocks = [
                self.section(section) if self.chance(section_prob) else section
                for section in sections
            ]
        body = "".join(blocks) + self.some(
            0.25, lambda: self.section(f"<p>{self.prose(self.choice([10, 30]))}</p>")
        )
        if self.chance(0.4):
            body = self.part("div", "content", body)

        heading_tag = self.choice(["h1"] * 7 + ["h2", "h2", ""])
        title = self.link(12) if self.chance(0.15) else self.words(self.randint(1, 12))
        headline = (
            f"<{heading_tag}{_WANTED}>{title}</{heading_tag}>" if heading_tag else ""
        )
        if self.chance(0.2):
            headline = self.part("header", "frame", headline)
        trailer = self.some(
            0.2, self.interruption, lambda: self.comments(plainly=self.chance(0.7))
        )
        if self.chance(0.05) and tag == "p":
            return headline + self.several(
                1, 6, lambda: f"<p{_WANTED}>{self.prose(mean_words)}</p>"
            )
        if self.chance(0.15):
            return headline + self.part("article", "content", body + trailer, _WANTED)
        return self.part("article", "content", headline + body + trailer, _WANTED)

    def section(self, inner_html: str) -> str:
        heading = self.some(0.6, lambda: f"<h2>{self.words(self.randint(1, 7))}</h2>")
        if self.chance(0.3):
            return self.part("section", "content", heading + inner_html)
        return f"<section{self.own_name(0.9, 0.8)}>{heading}{inner_html}</section>"

    def own_name(self, probability: float = 0.15, id_prob: float = 0.3) -> str:
        """Return, with the given probability, a style class or an arbitrary title-slug id for an article element."""
        if not self.chance(probability):
            return ""
        words = [self.coinage() for _ in range(self.choice([1, 1, 1, 2, 3]))]
        words += [
            self.choice(self.choice(list(_CLASS_WORDS_BY_SECTION.values())).split())
        ] * self.chance(0.6)
        slug = "-".join(self.sample(words, len(words)))
        css_class = self.choice([self.coinage(), self.choice(_STYLE_CLASSES)])
        return f' id="{slug}"' if self.chance(id_prob) else f' class="{css_class}"'

    def phrase(self) -> str:
        tag = self.choice(["span", "em", "code"])
        return (
            f" <{tag}{self.own_name(1)}>{self.prose(self.choice([2, 8, 30]))}</{tag}>"
        )

    def inline_aside(self) -> str:
        tag = self.choice(["span", "ins"])
        section_type = self.choice(["advert", "advert", "notice", "action"])
        attr = (
            ' style="display:none"'
            if self.chance(0.3)
            else self.name(section_type, telling=True)
        )
        return f" <{tag}{attr}{_UNWANTED}>{self.prose(self.choice([2, 8, 30]))}</{tag}>"

    def illustration(self) -> str:
        """Generate non-paragraph main content: a heading, list, quote, preformatted block, figure or table."""
        n_cells = self.randint(2, 4)
        return self.choice(
            [
                f"<h2{self.own_name(0.5, 0.8)}>{self.words(self.randint(1, 7))}</h2>",
                f"<h3{self.own_name(0.5, 0.8)}>{self.prose(5)}</h3>",
                f"<ul{self.own_name()}>{self.several(2, 6, lambda: f'<li>{self.prose(10)}</li>')}</ul>",
                f"<blockquote{self.own_name()}><p>{self.prose(30)}</p></blockquote>",
                f"<pre>{self.prose(20)}</pre>",
                f"<figure><img><figcaption>{self.prose(10)}</figcaption></figure>",
                f"<table>{self.several(1, 3, lambda: '<tr>' + f'<td>{self.prose(3)}</td>' * n_cells)}</table>",
            ]
        )

    def interruption(self) -> str:
        """Generate boilerplate to embed in an article, identifiable as such from its markup."""
        section_type = self.choice(["advert", "sidebar", "notice", "action"])
        aside = self.part("aside", section_type, self.blurb(), plainly=True)
        paragraph = f'<p class="{self.choice(_CLASS_WORDS_BY_SECTION[section_type].split())}"{_UNWANTED}>{self.prose(15)}</p>'
        hidden = f'<div style="display: none"{_UNWANTED}>{self.blurb()}</div>'
        footer = self.part("footer", "frame", self.blurb(), plainly=True)
        return self.choice(
            [
                aside,
                aside,
                aside,
                paragraph,
                hidden,
                footer,
                self.inline_aside(),
                self.links(),
                self.form(),
            ]
        )

    def masthead(self) -> str:
        site_name = self.choice(["<h1>{}</h1>", "<div>{}</div>", "{}"]).format(
            self.choice([self.link(), self.words(1)])
        )
        extras = self.some(0.4, lambda: f"<p>{self.prose(8)}</p>", self.menu, self.form)
        return self.part("header", "frame", site_name + extras)

    def menu(self) -> str:
        link_list = f"<ul>{self.several(1, 7, lambda: f'<li>{self.link()}</li>')}</ul>"
        return self.part(
            "nav",
            "navigation",
            self.choice([link_list, self.several(2, 7, lambda: f"{self.link()} | ")]),
        )

    def links(self) -> str:
        items = self.several(2, 5, lambda: f"<li>{self.link(9)}</li>")
        return self.part(
            "aside", "sidebar", f"{self.some(0.6, self.caption)}<ul>{items}</ul>"
        )

    def sidebar(self) -> str:
        def make_teaser() -> str:
            return self.part(
                "article", "sidebar", f"<h3>{self.link(7)}</h3><p>{self.prose(25)}</p>"
            )

        widgets = self.some(
            0.5,
            self.links,
            self.advert,
            self.form,
            self.blurb,
            lambda: self.several(1, 3, make_teaser),
        )
        return self.part("aside", "sidebar", self.some(0.5, self.caption) + widgets)

    def comments(self, plainly: bool = False, anonymous: bool = False) -> str:
        tag = self.choice(["div", "div", "li", "article"])
        mean_words = self.choice([15, 40, 90])
        empty_templates = [""] * 2 * (plainly or anonymous)
        author_template = self.choice(
            [
                "<div>{}</div>",
                '<a href="">{}</a>',
                "<b>{}</b>",
                "<h4>{}</h4>",
                *empty_templates,
            ]
        )
        attr = self.choice(["", self.name("comment")])
        is_plain_text = self.chance(0.25)

        def make_comment() -> str:
            paragraphs = self.several(
                1, self.choice([1, 1, 3]), lambda: f"<p>{self.prose(mean_words)}</p>"
            )
            body = author_template.format(self.words(2)) + (
                self.prose(mean_words) if is_plain_text else paragraphs
            )
            return f"<{tag}{attr}{_UNWANTED}>{body}{self.some(0.3, self.link)}</{tag}>"

        if not plainly and self.chance(0.4):
            return self.several(3, 8, make_comment)
        make_entry = (
            (lambda: f"<p>{self.prose(mean_words)}</p>")
            if plainly and self.chance(0.25)
            else make_comment
        )
        inner_html = (
            self.some(0.7, self.caption)
            + self.several(1, 7, make_entry)
            + self.some(0.3, self.form)
        )
        return self.part(
            "div" if plainly else "section", "comment", inner_html, plainly=plainly
        )

    def form(self) -> str:
        fields = f"{self.some(0.5, lambda: f'<label>{self.prose(4)}</label>')}<input><button>{self.words(1)}</button>"
        form = f"<form{_UNWANTED}>{self.some(0.4, self.caption, self.blurb)}{fields}</form>"
        return self.choice(
            [form, self.part("div", "action", self.some(0.5, self.blurb) + form)]
        )

    def advert(self) -> str:
        return self.part("div", "advert", self.choice([self.blurb(), self.link(10)]))

    def notice(self) -> str:
        return self.part(
            "div",
            "notice",
            self.blurb() + self.some(0.5, lambda: f"<button>{self.words(1)}</button>"),
        )

    def footer(self) -> str:
        return self.part(
            "footer", "frame", self.blurb() + self.some(0.3, self.menu, self.blurb)
        )

    def wrapped(self, inner_html: str) -> str:
        """Wrap the HTML in up to two unlabeled containers, whose class or id may refer to other sections they hold."""
        for _ in range(self.choice([0, 0, 1, 2])):
            attr = self.name(
                self.choice(["content", "content", "sidebar", "frame", "advert"])
            ) * self.chance(0.4)
            tag = self.choice(["div"] * 14 + ["form"])
            inner_html = f"<{tag}{attr}>{inner_html}</{tag}>"
        return inner_html

    def part(
        self,
        tag: str,
        section_type: str,
        inner_html: str,
        label: str | None = None,
        plainly: bool = False,
    ) -> str:
        """Build an element whose tag, class or id may indicate its section type. With `plainly`, at least one does."""
        tag = tag if self.chance(self.tag_share) else "div"
        attr = (
            self.name(section_type, plainly and tag == "div")
            if tag in ("div", "section") or self.chance(0.4)
            else ""
        )
        label = label or ("" if section_type == "content" else _UNWANTED)
        return f"<{tag}{attr}{label}>{inner_html}</{tag}>"

    def name(self, section_type: str, telling: bool = False) -> str:
        if telling or self.chance(self.name_share):
            word = self.choice(_CLASS_WORDS_BY_SECTION[section_type].split())
            template = self.choice(["{}", self.choice(_CLASS_NAME_TEMPLATES)])
            if self.chance(0.25):
                return f' id="{template.format(word)}"'
            suffix = self.choice(
                ["", "", "", f"-{self.coinage()}", f" {self.coinage()}"]
            )
            return f' class="{template.format(word)}{suffix}"'
        return self.choice(["", f' class="{self.coinage()}"'])

    def coinage(self) -> str:
        """Generate a random word that is unlikely to appear on any other page."""
        return "".join(self.choices(ascii_lowercase, k=7))

    def blurb(self) -> str:
        text = self.prose(self.choice([10, 20, 50])) + self.some(0.3, self.link)
        return self.choice([text, f"<p>{text}</p>"])

    def caption(self) -> str:
        return f"<h3>{self.words(self.randint(1, 3))}</h3>"

    def link(self, max_words: int = 2) -> str:
        return f' <a href="">{self.words(self.randint(1, max_words))}</a> '

    def prose(self, mean_words: int) -> str:
        n_words = 1 + int(self.expovariate(1 / mean_words))
        clause_len = self.choice([3, 6, 6, 10, 20, 1000])
        return ", ".join(
            self.words(min(clause_len, n_words - i))
            for i in range(0, n_words, clause_len)
        ) + "." * self.chance(0.9)

    def words(self, count: int) -> str:
        return " ".join("o" * length for length in self.choices(range(1, 11), k=count))

    def chance(self, probability: float) -> bool:
        return self.random() < probability

    def some(self, probability: float, *factories) -> str:
        """Call each factory with the given probability, in random order, and concatenate the results."""
        return "".join(
            factory()
            for factory in self.sample(factories, len(factories))
            if self.chance(probability)
        )

    def several(self, min_count: int, max_count: int, factory) -> str:
        return "".join(factory() for _ in range(self.randint(min_count, max_count)))
