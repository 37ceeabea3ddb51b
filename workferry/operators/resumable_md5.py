"""A resumable MD5 hash whose state can be passed from one task to another.

``hashlib`` does not expose the intermediate state of a hash. OpenSSL, which backs it, stores that
state in a pointer-free struct, so its bytes can be serialized and restored in any process.
"""

import ctypes
import sys
from contextlib import suppress
from importlib.util import find_spec

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Buffer size for OpenSSL's MD5_CTX, which takes 92 bytes.
_STATE_BYTES = 128
_DIGEST_BYTES = 16
_LIBRARY_NAMES = (
    "libcrypto.so.3",
    "libcrypto.so.1.1",
    "libcrypto.3.dylib",
    "libcrypto-3.dll",
)


class ResumableMd5:
    """Like ``hashlib.md5``, but can resume from the ``state`` of another instance."""

    def __init__(self, state: bytes | None = None):
        self._openssl = _load_openssl()
        self._context = ctypes.create_string_buffer(state or b"", _STATE_BYTES)
        if not state:
            self._openssl.MD5_Init(self._context)

    @property
    def state(self) -> bytes:
        return self._context.raw

    def update(self, data: bytes) -> None:
        self._openssl.MD5_Update(self._context, data, ctypes.c_size_t(len(data)))

    def hexdigest(self) -> str:
        """Return the hex digest of the data so far. The hash can still be updated afterwards."""
        digest = ctypes.create_string_buffer(_DIGEST_BYTES)
        self._openssl.MD5_Final(
            digest, ctypes.create_string_buffer(self.state, _STATE_BYTES)
        )
        return digest.raw.hex()


def _load_openssl() -> ctypes.CDLL:
    """Load the OpenSSL library that Python is linked against, falling back to the system's."""
    hashlib_spec = find_spec("_hashlib")
    linked_paths = (
        [hashlib_spec.origin] if hashlib_spec and hashlib_spec.has_location else []
    )
    for name in (*linked_paths, *_LIBRARY_NAMES):
        with suppress(OSError):
            library = ctypes.CDLL(name)
            if hasattr(library, "MD5_Init"):
                return library
    raise OSError(
        "continuing an MD5 in another task needs OpenSSL's libcrypto on the executors"
    )
