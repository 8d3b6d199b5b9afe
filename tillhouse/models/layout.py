"""How staged rows are partitioned into runs and ordered within them."""

from dataclasses import dataclass


@dataclass(frozen=True)
class RunLayout:
    """The columns that identify a run (`run`) and that sort the documents within it (`order`).

    The models process each run independently and keep the run columns, so building many runs in
    one pass gives the same result as building them sequentially.
    """

    run: tuple[str, ...] = ()
    order: tuple[str, ...] = ("arrival_no",)

    @property
    def columns(self) -> tuple[str, ...]:
        return self.run + self.order


ONE_LOAD = RunLayout()
BY_BATCH = RunLayout(run=("batch_date",))
BY_FILE = RunLayout(run=("file_name",), order=("line_no", "place"))
