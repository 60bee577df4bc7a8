"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenization and packing.

Every operator takes a DataFrame of documents with `doc_id` and `text` (pages: `page_id`, `url` and `html`).
Unless its docstring says otherwise:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row, including duplicate rows and rows with a duplicate or null id.
- Other columns are ignored regardless of name. The `drop_*` filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
