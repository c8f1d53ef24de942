"""RDF/XML syntax: the triples of one document, following the W3C RDF 1.1
XML Syntax grammar (node and property elements, typed nodes, property
attributes, rdf:li numbering, parseType Resource / Literal / Collection,
reification by rdf:ID, inherited xml:lang and xml:base).

This module is the per-document helper of the RDF/XML source; it runs inside
Spark tasks, one document at a time, and knows nothing about Spark.
"""

from __future__ import annotations

import re
import sys
import xml.etree.ElementTree as ET
from urllib.parse import urljoin, urlsplit

from triplegraph.model import RDF_LANG_STRING, RDF_NS, RDF_TYPE, RDF_XML_LITERAL, XSD_STRING

XML_NS = "http://www.w3.org/XML/1998/namespace"
_XML_BASE = "{%s}base" % XML_NS
_XML_LANG = "{%s}lang" % XML_NS

# Syntax names of the RDF vocabulary that may not name node or property elements.
_CORE = {"RDF", "ID", "about", "parseType", "resource", "nodeID", "datatype"}
_OLD = {"aboutEach", "aboutEachPrefix", "bagID"}
_NOT_NODE = {RDF_NS + n for n in _CORE | _OLD | {"li"}}
_NOT_PROPERTY = {RDF_NS + n for n in _CORE | _OLD | {"Description"}}
_NOT_PROPERTY_ATTR = {RDF_NS + n for n in _CORE | _OLD | {"Description", "li"}}
# Syntax attributes that may also be written without a namespace prefix.
_UNPREFIXED = {"ID", "about", "resource", "parseType", "type"}
_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.\-]*:")
_NCNAME = re.compile(r"^[A-Za-z_À-￿][\w.\-·À-￿]*$")


class InvalidDocument(ValueError):
    """The document is well-formed XML but not valid RDF/XML."""


def _name(tag: str) -> str:
    if not tag.startswith("{"):
        raise InvalidDocument(f"name without namespace: {tag}")
    ns, local = tag[1:].split("}", 1)
    return ns + local


def _resolve(base: str | None, ref: str) -> str:
    """``ref`` against ``base`` by RFC 3986; an absolute IRI stays as written."""
    try:
        if _SCHEME.match(ref):
            urlsplit(ref)
            return ref
        if base is None:
            return ref
        document = base.partition("#")[0]
        if ref == "" or ref.startswith("#"):
            return document + ref
        # urljoin knows the rules but only for some schemes.
        scheme, _, rest = document.partition(":")
        joined = urljoin("http:" + rest, ref).partition(":")[2] if rest.startswith("/") else rest.rpartition("/")[0] + ref
        return f"{scheme}:{joined}" + ("#" if ref.endswith("#") and "#" not in joined else "")
    except ValueError as exc:
        raise InvalidDocument(f"not an IRI: {ref!r}") from exc


def _depth(root: ET.Element) -> int:
    level, depth = [root], 0
    while level:
        level, depth = [child for el in level for child in el], depth + 1
    return depth


def _check_ncname(value: str) -> str:
    if not _NCNAME.match(value):
        raise InvalidDocument(f"not an XML name: {value!r}")
    return value


class _XmlLiterals:
    """Collects the content of properties with parseType="Literal", in document order.

    A parser target: elements of a parsed tree have lost their prefixes, which the
    exclusive canonical form of a literal keeps.
    """

    def __init__(self):
        self.literals: list[str] = []
        self.scope: list[tuple[str, str]] = []
        self.writer = None
        self.depth = 0

    def start_ns(self, prefix: str, uri: str) -> None:
        self.scope.append((prefix, uri))
        if self.writer:
            self.writer.start_ns(prefix, uri)

    def end_ns(self, prefix: str) -> None:
        self.scope.pop()

    def start(self, tag: str, attributes: dict) -> None:
        if self.writer:
            self.depth += 1
            self.writer.start(tag, attributes)
            return
        parse_type = attributes.get("{%s}parseType" % RDF_NS, attributes.get("parseType", "Resource"))
        if parse_type not in ("Resource", "Collection"):
            self.written: list[str] = []
            self.writer = ET.C14NWriterTarget(self.written.append, with_comments=True)
            for prefix, uri in dict(self.scope).items():
                self.writer.start_ns(prefix, uri)
            # The canonicaliser wants one root; its tags are cut off at the end.
            self.writer.start("x", {})

    def end(self, tag: str) -> None:
        if self.writer and self.depth:
            self.depth -= 1
            self.writer.end(tag)
        elif self.writer:
            self.writer.end("x")
            self.literals.append("".join(self.written)[len("<x>") : -len("</x>")])
            self.writer = None

    def data(self, text: str) -> None:
        if self.writer:
            self.writer.data(text)

    def comment(self, text: str) -> None:
        if self.writer:
            self.writer.comment(text)

    def pi(self, target: str, data: str) -> None:
        if self.writer:
            self.writer.pi(target, data)

    def close(self) -> list[str]:
        return self.literals


class _Document:
    def __init__(self, base: str | None, xml_literals: list[str]):
        self.base = base
        self.xml_literals = iter(xml_literals)
        self.triples: list[tuple] = []
        self.blank_count = 0
        self.ids: set[str] = set()

    def blank(self, label: str | None = None) -> tuple:
        if label is None:
            self.blank_count += 1
            return ("blank", f"\u0000{self.blank_count}")
        return ("blank", label)

    def emit(self, subject: tuple, predicate: str, obj: tuple) -> None:
        self.triples.append((subject, predicate, obj))

    def reify_id(self, base: str | None, value: str) -> tuple:
        iri = _resolve(base, "#" + _check_ncname(value))
        if iri in self.ids:
            raise InvalidDocument(f"rdf:ID used twice: {value}")
        self.ids.add(iri)
        return ("iri", iri)

    @staticmethod
    def scope(el: ET.Element, base: str | None, lang: str | None) -> tuple[str | None, str | None]:
        if _XML_BASE in el.attrib:
            base = _resolve(base, el.attrib[_XML_BASE])
        if _XML_LANG in el.attrib:
            lang = el.attrib[_XML_LANG] or None
        return base, lang

    def literal(self, text: str, lang: str | None, datatype: str | None = None) -> tuple:
        if datatype is not None:
            return ("literal", text, datatype, None)
        return ("literal", text, RDF_LANG_STRING if lang else XSD_STRING, lang)

    @staticmethod
    def _split_attrs(el: ET.Element) -> tuple[dict, list]:
        syntax, others = {}, []
        for key, value in el.attrib.items():
            if key.startswith("{" + XML_NS + "}"):
                continue
            iri = RDF_NS + key if key in _UNPREFIXED else _name(key)
            if iri[len(RDF_NS):] in _CORE | _OLD and iri.startswith(RDF_NS):
                syntax[iri[len(RDF_NS):]] = value
            else:
                others.append((iri, value))
        return syntax, others

    def _property_attributes(self, subject: tuple, attrs: list, base, lang) -> None:
        for iri, value in attrs:
            if iri in _NOT_PROPERTY_ATTR:
                raise InvalidDocument(f"forbidden property attribute {iri}")
            if iri == RDF_TYPE:
                self.emit(subject, iri, ("iri", _resolve(base, value)))
            else:
                self.emit(subject, iri, self.literal(value, lang))

    @staticmethod
    def _no_text(text: str | None) -> None:
        if text is not None and text.strip():
            raise InvalidDocument("text where only elements are allowed")

    def node(self, el: ET.Element, base: str | None, lang: str | None) -> tuple:
        base, lang = self.scope(el, base, lang)
        kind = _name(el.tag)
        if kind in _NOT_NODE:
            raise InvalidDocument(f"forbidden node element {kind}")
        syntax, attrs = self._split_attrs(el)
        unknown = set(syntax) - {"about", "ID", "nodeID"}
        if unknown:
            raise InvalidDocument(f"unexpected attributes {sorted(unknown)} on a node element")
        if len(syntax) > 1:
            raise InvalidDocument("node element with more than one of rdf:about, rdf:ID, rdf:nodeID")
        if "about" in syntax:
            subject = ("iri", _resolve(base, syntax["about"]))
        elif "ID" in syntax:
            subject = self.reify_id(base, syntax["ID"])
        elif "nodeID" in syntax:
            subject = self.blank(_check_ncname(syntax["nodeID"]))
        else:
            subject = self.blank()
        if kind != RDF_NS + "Description":
            self.emit(subject, RDF_TYPE, ("iri", kind))
        self._property_attributes(subject, attrs, base, lang)
        self._no_text(el.text)
        counter = [1]
        for child in el:
            self.property(child, subject, base, lang, counter)
            self._no_text(child.tail)
        return subject

    def property(self, el: ET.Element, subject: tuple, base, lang, counter: list) -> None:
        base, lang = self.scope(el, base, lang)
        predicate = _name(el.tag)
        if predicate == RDF_NS + "li":
            predicate = f"{RDF_NS}_{counter[0]}"
            counter[0] += 1
        if predicate in _NOT_PROPERTY:
            raise InvalidDocument(f"forbidden property element {predicate}")
        syntax, attrs = self._split_attrs(el)
        unknown = set(syntax) - {"ID", "parseType", "resource", "nodeID", "datatype"}
        if unknown:
            raise InvalidDocument(f"unexpected attributes {sorted(unknown)} on a property element")
        children = list(el)
        parse_type = syntax.get("parseType")
        if parse_type is not None:
            if set(syntax) - {"ID", "parseType"} or attrs:
                raise InvalidDocument("parseType with other attributes")
            if parse_type == "Resource":
                obj = self.blank()
                self._no_text(el.text)
                inner = [1]
                for child in children:
                    self.property(child, obj, base, lang, inner)
                    self._no_text(child.tail)
            elif parse_type == "Collection":
                self._no_text(el.text)
                items = []
                for child in children:
                    items.append(self.node(child, base, lang))
                    self._no_text(child.tail)
                obj = ("iri", RDF_NS + "nil")
                for item in reversed(items):
                    cell = self.blank()
                    self.emit(cell, RDF_NS + "first", item)
                    self.emit(cell, RDF_NS + "rest", obj)
                    obj = cell
            else:
                obj = ("literal", next(self.xml_literals), RDF_XML_LITERAL, None)
        elif children:
            if len(children) != 1 or set(syntax) - {"ID"} or attrs:
                raise InvalidDocument("property element with several nodes or extra attributes")
            self._no_text(el.text)
            self._no_text(children[0].tail)
            obj = self.node(children[0], base, lang)
        elif (el.text or "") != "" or "datatype" in syntax or not (
            "resource" in syntax or "nodeID" in syntax or attrs
        ):
            if set(syntax) - {"ID", "datatype"} or attrs:
                raise InvalidDocument("literal property element with resource attributes")
            datatype = syntax.get("datatype")
            obj = self.literal(el.text or "", lang, None if datatype is None else _resolve(base, datatype))
        else:
            if "resource" in syntax and "nodeID" in syntax:
                raise InvalidDocument("both rdf:resource and rdf:nodeID")
            if "resource" in syntax:
                obj = ("iri", _resolve(base, syntax["resource"]))
            elif "nodeID" in syntax:
                obj = self.blank(_check_ncname(syntax["nodeID"]))
            else:
                obj = self.blank()
            self._property_attributes(obj, attrs, base, lang)
        self.emit(subject, predicate, obj)
        if "ID" in syntax:
            statement = self.reify_id(base, syntax["ID"])
            self.emit(statement, RDF_TYPE, ("iri", RDF_NS + "Statement"))
            self.emit(statement, RDF_NS + "subject", subject)
            self.emit(statement, RDF_NS + "predicate", ("iri", predicate))
            self.emit(statement, RDF_NS + "object", obj)


def parse_document(content: bytes, document_base: str | None = None) -> list[tuple]:
    """Triples of one RDF/XML document as flat tuples
    ``(subject, predicate, uri, value, datatype, lang)``; blank subjects are
    left out and blank objects have all four object fields None.

    Raises ``ET.ParseError``, ``ValueError`` or ``LookupError`` for a document
    that is not well-formed UTF-8 XML (or declares an encoding that can't be
    read), and ``InvalidDocument`` for one that is not valid RDF/XML.
    """
    content.decode("utf-8")
    root = ET.fromstring(content)
    # Nested elements are nested calls, four at most for each.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 4 * _depth(root) + 1000))
    xml_literals = ET.XML(content, ET.XMLParser(target=_XmlLiterals())) if b"parseType" in content else []
    doc = _Document(document_base, xml_literals)
    base, lang = doc.scope(root, document_base, None)
    if _name(root.tag) == RDF_NS + "RDF":
        if set(doc._split_attrs(root)[0]) or doc._split_attrs(root)[1]:
            raise InvalidDocument("attributes on rdf:RDF")
        doc._no_text(root.text)
        for child in root:
            doc.node(child, base, lang)
            doc._no_text(child.tail)
    else:
        doc.node(root, base, lang)
    out = []
    for subject, predicate, obj in doc.triples:
        if subject[0] != "iri":
            continue
        if obj[0] == "iri":
            out.append((subject[1], predicate, obj[1], None, None, None))
        elif obj[0] == "literal":
            out.append((subject[1], predicate, None, obj[1], obj[2], obj[3]))
        else:
            out.append((subject[1], predicate, None, None, None, None))
    return out
