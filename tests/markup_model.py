"""What a page says according to Python's own HTML parser, to compare the expressions with."""

from html.parser import HTMLParser
from urllib.parse import urldefrag, urljoin, urlsplit


class Page(HTMLParser):
    def __init__(self, html: str | None):
        super().__init__()
        self.addresses = []
        self._titles = []
        self._texts = []
        self._inside = None
        self.feed(html or "")
        self.close()
        self.title = " ".join("".join(self._titles[:1]).split()) or None
        self.text = " ".join("".join(self._texts).split()) or None

    def handle_starttag(self, tag, attrs):
        self._texts.append(" ")
        if tag in ("title", "script", "style"):
            self._inside = tag
        if tag == "title":
            self._titles.append("")
        address = next((value for name, value in attrs if name == "href"), None)
        if tag == "a" and address is not None:
            self.addresses.append(address.strip())

    def handle_endtag(self, tag):
        self._texts.append(" ")
        self._inside = None

    def handle_comment(self, data):
        self._texts.append(" ")

    handle_decl = handle_comment

    def handle_data(self, data):
        if self._inside == "title":
            self._titles[-1] += data
        elif self._inside is None:
            self._texts.append(data)

    def targets(self, url: str) -> list[str]:
        resolved = [urldefrag(urljoin(url, address)).url for address in self.addresses]
        return [each for each in resolved if urlsplit(each).scheme in ("http", "https")]
