"""The corpus folders that the tests read, and the settings that they are read with."""

import pytest
