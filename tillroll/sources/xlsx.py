"""Extract columns by header name from a single .xlsx file. Runs on executors; type casting is left to Spark."""

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

Cells = list[str | None]


class Workbook:
    """Streaming .xlsx reader. ``titles_seen`` accumulates the matched headers as rows are read."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_path = dict(self._links("").values())["officeDocument"]
        root = ElementTree.fromstring(self._archive.read(workbook_path))
        relationships = self._links(workbook_path)
        self._xmlns = root.tag.removesuffix("workbook")
        self.sheets = [
            relationships[_get_relationship_id(sheet)][1]
            for sheet in root.iterfind("{*}sheets/{*}sheet")
        ]
        self.counts_from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in root.iterfind("{*}workbookPr")
        )
        strings_path = dict(relationships.values()).get("sharedStrings")
        self._shared = (
            [self._text(element) for element in self._stream(strings_path, "si")]
            if strings_path
            else []
        )
        self.titles_seen: set[str] = set()

    def rows(self, titles: Sequence[str]) -> Iterator[tuple[int, int, Cells, Cells]]:
        """Yield (sheet number, row number, texts, numbers) for each data row, for the columns named in ``titles``."""
        for sheet_no, member in enumerate(self.sheets, 1):
            output_index: dict[int, int] = {}
            row_no = 0
            for row in self._stream(member, "row"):
                row_no = int(row.get("r", row_no + 1))
                if not 0 < row_no < 2**31:
                    raise ValueError(f"No sheet has a row {row_no}")
                if row_no == 1:
                    first_column = {
                        text: column
                        for column, text, _ in reversed(list(self._cells(row)))
                    }
                    output_index = {
                        first_column[title]: i
                        for i, title in enumerate(titles)
                        if title in first_column
                    }
                    self.titles_seen.update(titles[i] for i in output_index.values())
                elif output_index:
                    texts = [None] * len(titles)
                    numbers = [None] * len(titles)
                    for column, text, number in self._cells(row):
                        if column in output_index:
                            (
                                texts[output_index[column]],
                                numbers[output_index[column]],
                            ) = (text, number)
                    yield sheet_no, row_no, texts, numbers

    def _cells(
        self, row: ElementTree.Element
    ) -> Iterator[tuple[int, str | None, str | None]]:
        """Yield (column number, text, number) for each text or numeric cell."""
        column = 0
        for cell in row:
            column = _parse_column_number(cell.get("r", "")) or column + 1
            cell_type = cell.get("t", "n")
            value = cell.findtext(self._xmlns + "v")
            if cell_type == "n":
                yield column, None, value
            elif cell_type == "s" and value:
                yield column, self._shared[int(value)], None
            elif cell_type == "str":
                yield column, value, None
            elif cell_type == "inlineStr":
                yield column, "".join(
                    map(self._text, cell.findall(self._xmlns + "is"))
                ), None

    def _text(self, element: ElementTree.Element) -> str:
        """Return the element's text, concatenating any rich text runs."""
        parts = [element, *element.findall(self._xmlns + "r")]
        return "".join(part.findtext(self._xmlns + "t", "") for part in parts)

    def _stream(self, member: str, tag: str) -> Iterator[ElementTree.Element]:
        """Yield ``tag`` elements incrementally to avoid loading a whole sheet into memory."""
        tag = self._xmlns + tag
        with self._archive.open(member) as xml:
            for _, element in ElementTree.iterparse(xml):
                if element.tag == tag:
                    yield element
                    element.clear()

    def _links(self, member: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of ``member`` to its type and target path."""
        folder, name = posixpath.split(member)
        relationships = ElementTree.fromstring(
            self._archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
        )
        return {
            relationship.attrib["Id"]: (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join(folder, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in relationships
        }


def _get_relationship_id(sheet: ElementTree.Element) -> str | None:
    return next(
        (value for name, value in sheet.attrib.items() if name.endswith("}id")), None
    )


def _parse_column_number(cell_ref: str) -> int:
    """Return the column number of a cell reference: 1 for ``A7``, 28 for ``AB7``, 0 if it is empty."""
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number
