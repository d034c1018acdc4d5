"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package.
"""

from ebbline.session import ship_modules_with_tasks
from ebbline.sources import files

ship_modules_with_tasks(__name__, files.__name__)
