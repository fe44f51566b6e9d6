"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Unless an operator documents otherwise:

- rows with a null id are dropped, and rows sharing an id count as one document or page;
- identical texts with different ids are distinct documents, and ties go to the smaller id;
- null text is treated as empty, and words are delimited by spaces and ``\\t\\n\\v\\f\\r``;
- only the named columns are read, so other columns cannot collide, and filters pass them through;
- empty input produces an empty result with the usual schema;
- texts are read whole, and task memory scales with the longest text rather than the table size.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
