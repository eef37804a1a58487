"""Made-up pages with a known main text, to train on where no labelled pages are at hand.

They vary what real sites vary: semantic tags, telling class names, meaningless ones or layout
tables; articles from none or one line to many sections; and boilerplate around and inside the
article. The words are random letters, since no feature reads them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from random import Random
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from appgauge.execution import ship_package
from appgauge.llm.pages.cues import LAYOUT_WORDS, PAGE_PARTS

_INLINE_BOILERPLATE_TYPES = ("advert", "advert", "notice", "comments", "links")


def generate_synthetic_pages(
    spark: SparkSession, num_pages: int = 4000, first_seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` rows of ``html`` and its main ``text``, deterministically per seed."""
    ship_package(spark)
    return spark.range(first_seed, first_seed + num_pages).mapInArrow(
        _generate_page_batches, "html string, text string"
    )


def _generate_page_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [SyntheticLayout(seed).page() for seed in batch[0].to_pylist()]
        )


class SyntheticLayout:
    """Seeded generator for a single random HTML page."""

    def __init__(self, seed: int):
        self._random = Random(seed)
        self._semantic, self._named = self._pick(
            (0.9, 0.3), (0.7, 1), (0, 1), (0.3, 0.6), (0, 0)
        )
        self._bare, self._in_table = self._chance(0.4), self._chance(0.12)
        rare_templates = (
            "<p>{}",
            "<div>{}</div>",
            "{}<br><br>",
            self._box("<p>{}</p>"),
        )
        self._paragraph = self._pick(*["<p>{}</p>"] * 7, *rare_templates)
        self._vocabulary = [self._word() for _ in range(40)]
        self._main_text: list[str] = []

    def page(self) -> dict[str, str]:
        fragment_builders = (
            self._article,
            lambda: self._flow(3),
            lambda: self._kept(1, 200),
        )
        body = self._pick(*fragment_builders)() if self._chance(0.06) else self._site()
        return {
            "html": f"<html><body>{body}</body></html>",
            "text": "\n".join(self._main_text),
        }

    def _site(self) -> str:
        before = self._some(0.2, self._menu, self._advert, self._notice)
        after = self._some(0.35, self._links, self._advert, self._comments, self._form)
        main_column = (
            before + self._some(0.96 if self._named == 1 else 1, self._article) + after
        )
        if self._chance(0.5):
            main_column = self._part("content", main_column, "main")
        columns = [
            self._some(0.2, self._sidebar),
            main_column,
            self._some(0.5, self._sidebar),
        ]
        top = self._some(0.6, self._header, self._menu)
        top += self._some(0.3, self._advert, self._notice)
        bottom = self._some(0.2, self._comments, self._form, self._advert, self._notice)
        bottom += self._some(0.85, self._footer)
        if self._in_table:
            rows = [[self._pick(top, self._blurb(25))], columns, [self._blurb(25)]]
            body = "<table>{}</table>".format(
                "".join("<td>".join(["<tr>", *row]) for row in rows)
            )
        else:
            body = self._wrapped(top + self._wrapped("".join(columns)) + bottom)
        if self._chance(0.15):
            name = self._name(self._pick("sidebar", "comments", "advert", "menu"))
            body = self._pick(
                f"<form>{body}</form>", f'<div class="page has-{name}">{body}</div>'
            )
        return body

    def _article(self) -> str:
        tag = self._pick(*["h1"] * 6, "h2", "", "")
        header = tag and f"<{tag}>{self._perhaps_linked(0.15, 12)}</{tag}>"
        if header and self._chance(0.2):
            header += f"<p>{self._kept(2, 6)}</p>"
        if header and self._chance(0.2):
            header_template = self._pick(
                "<header>{}</header>", '<div class="entry-header">{}</div>'
            )
            header = (
                header_template.format(header) if self._named else self._box(header)
            )
        if self._chance(0.2):
            section_template = self._pick(
                "<section>{}</section>", self._part("content", "{}", "div")
            )
            heading_probability = self._pick(0, 1, 1)
            sections = (
                self._some(heading_probability, self._heading) + self._flow(4)
                for _ in self._times(2, 4)
            )
            body = "".join(
                section_template.format(section) + self._some(0.2, self._advert)
                for section in sections
            )
        else:
            body = self._flow(self._pick(1, 3, 8, 25))
        if self._chance(0.3):
            body = self._part("content", body, "div")
        body += self._some(0.15, self._links, self._comments, self._form)
        if self._named == 1:
            header = self._some(0.1, self._named_list) + header
            body += self._some(0.15, self._named_list)
        if self._semantic and self._chance(0.1):
            body += f"<footer>{self._prose(3, 20)}</footer>"
        if self._in_table and self._chance(0.6):
            return header + body + "</p>"
        if header.startswith("<h1") and self._chance(0.2):
            # A post's CSS classes often include its topics, which can resemble boilerplate cues.
            topic = self._name(self._pick("links", "comments", "footer", "form"))
            tagged_post = f'<div class="post topic-{topic}">{header}{body}</div>'
            return self._pick(
                tagged_post, self._box(header + self._part("content", body))
            )
        return self._part("content", header + body)

    def _flow(self, max_paragraphs: int) -> str:
        """Paragraphs, with the things that stand between the paragraphs of an article."""
        blocks = []
        for _ in self._times(1, max_paragraphs):
            template = self._paragraph if self._chance(0.93) else self._box("{}", "p")
            blocks.append(
                self._anchored(template).format(
                    self._kept(1, self._pick(4, 30, 80, 200))
                )
            )
            blocks.append(self._some(0.06, self._heading, self._inset, self._inset))
            blocks.append(
                self._some(0.015, self._links, self._form, self._inline_boilerplate)
            )
            blocks.append(
                self._some(0.12 if max_paragraphs > 2 else 0.06, self._section)
            )
            # Prose inside an article counts as main text unless it is marked as boilerplate.
            if self._named == 1:
                blocks.append(
                    self._some(0.04, self._advert, self._notice, self._sidebar)
                )
                blocks.append(self._some(0.04, self._sources, self._foreign_line))
            elif self._chance(0.05):
                blocks.append(self._part("advert", self._link(12)))
        return "".join(blocks)

    def _section(self) -> str:
        """Generate a titled article section whose id or class may resemble a boilerplate cue."""
        attribute = self._pick(
            "", f' id="{self._word()}"', *[f' id="{self._topic()}"'] * 2
        )
        tag = self._pick("section", "section", "div") if self._semantic else "div"
        if tag == "section" and self._chance(0.25):
            part = self._pick(*sorted(PAGE_PARTS.keys() - {"advert", "comments"}))
            attribute = f' class="{self._name(part)}-{self._word()}{self._word()}"'
        return f"<{tag}{attribute}>{self._heading()}{self._flow(2)}</{tag}>"

    def _topic(self) -> str:
        words = [self._name(self._pick(*PAGE_PARTS)), self._word() + self._word()]
        return "-".join(self._random.sample(words, 2))

    def _inline_boilerplate(self) -> str:
        tag = self._pick("span", "ins", "small")
        name = self._name(self._pick(*_INLINE_BOILERPLATE_TYPES))
        name += self._pick("", "", f"-{self._pick(*LAYOUT_WORDS)}")
        return f'<{tag} class="{name}">{self._pick(self._prose(1, 25), self._link(6))}</{tag}>'

    def _heading(self) -> str:
        name = self._pick(
            self._name(self._pick("links", "form", "menu")), self._topic()
        )
        id_attribute = f' id="{name}"' * self._chance(0.2)
        tag = self._pick("h2", "h3")
        template = "<{0}{1}>{2}</{0}>"
        if self._named == 1 and self._chance(0.2):
            template = self._pick(
                '<{0} class="header">{2}</{0}>', "<header><{0}>{2}</{0}></header>"
            )
        return template.format(tag, id_attribute, self._perhaps_linked(0.15, 8))

    def _anchored(self, markup: str) -> str:
        """Occasionally give the first element an id that may resemble a boilerplate cue."""
        is_block = markup.startswith(("<p>", "<ul>", "<figure>", "<table>"))
        if self._named == 1 and is_block and self._chance(0.06):
            return markup.replace(">", f' id="{self._topic()}">', 1)
        return markup

    def _perhaps_linked(self, probability: float, max_words: int) -> str:
        """Generate main text, possibly wrapped in a link if all of the page's menus have cues."""
        text = self._kept(1, max_words)
        return (
            f"<a href=/>{text}</a>"
            if self._named == 1 and self._chance(probability)
            else text
        )

    def _sources(self) -> str:
        wrapper_template, item_template = self._pick(
            ("<ol>{}</ol>", "<li>{}"), ("{}", "<p>{}</p>")
        )
        links = (
            item_template.format(self._perhaps_linked(1, 10)) for _ in self._times(1, 4)
        )
        return wrapper_template.format("".join(links))

    def _named_list(self) -> str:
        links = "".join(f"<li>{self._link(3)}" for _ in self._times(2, 6))
        return f'<ul class="{self._name(self._pick("menu", "links"))}">{links}</ul>'

    def _foreign_line(self) -> str:
        name = self._name(self._pick(*_INLINE_BOILERPLATE_TYPES))
        template = self._pick(
            *[f'<p class="{name}">{{}}</p>'] * 2, '<div class="banner">{}</div>'
        )
        return template.format(self._prose(3, 40))

    def _inset(self) -> str:
        wrapper_template, item_template, max_items, max_words = self._pick(
            ("<ul>{}</ul>", "<li>{}</li>", 10, 5),
            ("<ol>{}</ol>", "<li>{}", 5, 25),
            (
                "<ol>{}</ol>",
                "<li><p>{}</p></li>" if self._named == 1 else "<li>{}",
                3,
                30,
            ),
            ("<ul>{}</ul>", "<li>{}<ul><li>{}</li></ul></li>", 2, 9),
            ("<dl>{}</dl>", "<dt>{}<dd>{}", 3, 15),
            ("<blockquote>{}</blockquote>", "<p>{}</p>", 2, 50),
            ("{}", "<blockquote>{}</blockquote>", 1, 50),
            ("{}", "<pre>{}</pre>", 1, 30),
            ("<div>{}</div>", "<p>{}</p>", 3, 80),
            ("<figure><img src=a>{}</figure>", "<figcaption>{}</figcaption>", 1, 12),
            ("<table><tbody>{}</table>", "<tr><td>{}</td><td>{}</td></tr>", 5, 4),
            ("<table>{}</table>", "<tr class=header><th>{}<th>{}", 1, 4),
        )
        items = "".join(
            item_template.format(
                *(self._kept(1, max_words) for _ in range(item_template.count("{}")))
            )
            for _ in self._times(1, max_items)
        )
        return self._wrapped(self._anchored(wrapper_template).format(items))

    def _menu(self) -> str:
        return self._part("menu", self._link_list(2))

    def _header(self) -> str:
        site_name = self._pick(self._link(3), self._prose(1, 3))
        logo = self._pick("<h1>{}</h1>", "<div>{}</div>", "{}").format(site_name)
        tagline = f"<p>{self._prose(3, 14)}</p>" * self._chance(0.4)
        return self._part("header", logo + tagline + self._some(0.5, self._menu))

    def _footer(self) -> str:
        return self._part(
            "footer", self._blurb(30) + self._link_list(2) * self._chance(0.5)
        )

    def _sidebar(self) -> str:
        widgets = (
            self._pick(self._links, self._advert, self._about)()
            for _ in self._times(1, 3)
        )
        plain_content = (
            self._caption() + self._blurb(70) + self._link_list(6) * self._chance(0.5)
        )
        return self._part("sidebar", self._pick("".join(widgets), plain_content))

    def _about(self) -> str:
        return self._box(self._caption() + self._blurb(60))

    def _advert(self) -> str:
        if self._named == 1 and self._chance(0.15):
            return f'<p class="{self._name("advert")}">{self._prose(3, 25)}</p>'
        return self._part("advert", self._pick(self._blurb(20), self._link(12)))

    def _notice(self) -> str:
        return self._part(
            "notice", self._blurb(40) + self._link(2) * self._chance(0.5), "div"
        )

    def _form(self) -> str:
        fields = f"<label>{self._prose(1, 3)}</label><input>"
        description = self._blurb(20) * self._chance(0.6)
        wrapped_form = self._part(
            "form", f"{self._caption()}{description}<form>{fields}</form>", "div"
        )
        return self._pick(wrapped_form, f"<form>{description}{fields}</form>")

    def _links(self) -> str:
        links = self._link_list(8)
        if self._chance(0.3):
            card_template = self._box(
                "<h3>{}</h3><p>{}</p>", self._pick("article", "div")
            )
            teasers = (
                card_template.format(self._link(8), self._prose(8, 30))
                for _ in self._times(2, 4)
            )
            links = "".join(teasers)
        return self._part("links", self._caption() + links)

    def _comments(self) -> str:
        comment_template = self._pick(
            self._part("comments", "{}"), "<article>{}</article>", "<li>{}</li>"
        )
        author_template = self._pick(
            "<b>{}</b>", "<div>{}</div>", "<a href=/>{}</a>", "<h4>{}</h4>", ""
        )
        body_template = self._pick("{}", "{}", self._part("content", "{}", "div"))
        comments = ""
        for _ in self._times(1, self._pick(3, 12)):
            body = "".join(
                f"<p>{self._prose(3, 90)}</p>" for _ in self._times(1, self._pick(1, 3))
            )
            comments += comment_template.format(
                author_template.format(self._prose(1, 3)) + body_template.format(body)
            )
        comments = (
            f"<ol>{comments}</ol>" if comment_template.startswith("<li") else comments
        )
        comments += self._some(0.3, self._form)
        return self._part("comments", self._caption() + comments, "section")

    def _part(self, part: str, inner_html: str, tag: str = "") -> str:
        """Wrap ``inner_html`` in an element whose tag or attributes may identify the page part."""
        tag = (
            (tag or PAGE_PARTS[part][0] or "div").split()[0]
            if self._chance(self._semantic)
            else "div"
        )
        if self._chance(self._named) or (
            self._semantic > 0.5 and tag in ("div", "section")
        ):
            name = self._name(part) + self._pick(
                "", "", "", "-area", " left", "-main", "-content"
            )
            if self._chance(0.15):
                return f'<{tag} class="{self._word()}-{name}">{inner_html}</{tag}>'
            return f'<{tag} {self._pick("class", "class", "id")}="{name}">{inner_html}</{tag}>'
        return self._box(inner_html, tag)

    def _box(self, inner_html: str, tag: str = "div") -> str:
        attributes = "" if self._bare else f' class="x{self._random.randrange(9999)}"'
        return f"<{tag}{attributes}>{inner_html}</{tag}>"

    def _wrapped(self, inner_html: str) -> str:
        return (
            self._wrapped(self._box(inner_html)) if self._chance(0.35) else inner_html
        )

    def _link_list(self, max_words: int) -> str:
        wrapper_template, item_template = self._pick(
            ("<ul>{}</ul>", "<li>{}"), ("{}", "{} | "), ("<p>{}</p>", "{} ")
        )
        return wrapper_template.format(
            "".join(
                item_template.format(self._link(max_words)) for _ in self._times(2, 6)
            )
        )

    def _link(self, max_words: int) -> str:
        return f"<a href=/>{self._prose(1, max_words)}</a>"

    def _caption(self) -> str:
        return self._pick("<h2>{}</h2>", "<h3>{}</h3>", "").format(self._prose(1, 3))

    def _blurb(self, max_words: int) -> str:
        template = self._pick("{}", "{}", "<p>{}</p>", "<p>{}</p><p>{}</p>")
        return template.format(self._prose(3, max_words), self._prose(3, max_words))

    def _kept(self, min_words: int, max_words: int) -> str:
        """Generate and record a main text block, then optionally add inline markup or boilerplate."""
        self._main_text.append(self._prose(min_words, max_words))
        words = self._main_text[-1].split()
        if len(words) > 3 and self._chance(0.35):
            name = self._pick(
                self._topic(), self._name(self._pick("header", "footer", "menu"))
            )
            span_tags = (f'<span class="{name}">', "</span>")
            open_tag, close_tag = self._pick(
                *[("<a href=/>", "</a>"), ("<b>", "</b>")] * 4, span_tags
            )
            words[1] = open_tag + words[1]
            words[self._random.randint(1, min(len(words) * 2 // 3, 20))] += close_tag
        elif self._chance(0.05):
            words.insert(
                self._random.randint(0, len(words)), self._inline_boilerplate()
            )
        return " ".join(words)

    def _prose(self, min_words: int, max_words: int) -> str:
        words = self._random.choices(
            self._vocabulary, k=self._random.randint(min_words, max_words) - 1
        )
        return " ".join([self._word() + self._word(), *words])

    def _word(self) -> str:
        return "".join(
            self._random.choices(ascii_lowercase, k=self._random.randint(2, 8))
        )

    def _name(self, part: str) -> str:
        return self._pick(*PAGE_PARTS[part][1].split())

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._chance(probability))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability

    def _pick(self, *options):
        return self._random.choice(options)
