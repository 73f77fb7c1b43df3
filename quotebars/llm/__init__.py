"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and packing.

Nothing else in the library depends on this package.
"""

from quotebars.session import register_pickle_by_value

register_pickle_by_value(__name__)
