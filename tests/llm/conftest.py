from tests.conftest import spark
