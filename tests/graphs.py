"""Small hand-made graphs for tests.

The golden graph is made up for the tests: its names are labels, not real compounds or diseases.
"""

from __future__ import annotations

GOLDEN_NODES = [
    ("c1", "Furosemide", "Compound"),
    ("c2", "Beta", "Compound"),
    ("c3", "Gamma", "Compound"),
    ("g1", "G1", "Gene"),
    ("g2", "G2", "Gene"),
    ("d1", "D1", "Disease"),
    ("d2", "D2", "Disease"),
    ("pc1", "PC1", "PharmacologicClass"),
    ("pw1", "PW1", "Pathway"),
    ("a1", "A1", "Anatomy"),
]

GOLDEN_EDGES = [
    ("c1", "CbG", "g1"), ("c1", "CbG", "g2"), ("c2", "CbG", "g1"),
    ("c1", "CtD", "d1"), ("c2", "CtD", "d1"), ("c3", "CtD", "d2"),
    ("d1", "DaG", "g1"), ("d2", "DaG", "g1"), ("d2", "DaG", "g2"),
    ("pc1", "PCiC", "c1"), ("pc1", "PCiC", "c3"),
    ("c1", "CrC", "c2"), ("c2", "CrC", "c3"),
    ("d1", "DrD", "d2"),
    ("c1", "CpD", "d2"), ("c2", "CpD", "d2"),
    ("g1", "GpPW", "pw1"), ("g2", "GpPW", "pw1"),
    ("a1", "AeG", "g1"),
    ("d2", "DlA", "a1"),
    ("c1", "CdG", "g1"), ("c2", "CdG", "g2"),
]

# Expected (path_count, dwpc) from 'Furosemide' with w = 0.4, by brute-force search, keyed by
# (metapath id, mode) and target key.
GOLDEN_SCORES = {
    ("CbGbCtD", "walk"): {"d1": (3, 1.015152)},
    ("CbGbCtD", "trail"): {"d1": (1, 0.329877)},
    ("CbGaD", "walk"): {"d1": (1, 0.435275), "d2": (2, 0.904226)},
    ("CbGaD", "trail"): {"d1": (1, 0.435275), "d2": (2, 0.904226)},
    ("CiPCiCtD", "walk"): {"d1": (1, 0.435275), "d2": (1, 0.574349)},
    ("CiPCiCtD", "trail"): {"d2": (1, 0.574349)},
    ("CrCtD", "walk"): {"d1": (1, 0.574349)},
    ("CrCtD", "trail"): {"d1": (1, 0.574349)},
    ("CtDrD", "walk"): {"d2": (1, 0.757858)},
    ("CtDrD", "trail"): {"d2": (1, 0.757858)},
    ("CrCrCtD", "walk"): {"d1": (1, 0.435275), "d2": (1, 0.574349)},
    ("CrCrCtD", "trail"): {"d2": (1, 0.574349)},
    ("CpDpCtD", "walk"): {"d1": (2, 0.870551)},
    ("CpDpCtD", "trail"): {"d1": (1, 0.435275)},
    ("CbGpPWpGaD", "walk"): {"d1": (2, 0.579877), "d2": (4, 1.019342)},
    ("CbGpPWpGaD", "trail"): {"d1": (1, 0.329877), "d2": (2, 0.5)},
    ("CbGeAlD", "walk"): {"d2": (1, 0.574349)},
    ("CbGeAlD", "trail"): {"d2": (1, 0.574349)},
    ("CrCbGaD", "walk"): {"d1": (1, 0.435275), "d2": (1, 0.329877)},
    ("CrCbGaD", "trail"): {"d1": (1, 0.435275), "d2": (1, 0.329877)},
    ("CbGdCrCtD", "walk"): {"d1": (2, 0.765152), "d2": (1, 0.574349)},
    ("CbGdCrCtD", "trail"): {"d1": (2, 0.765152), "d2": (1, 0.574349)},
}
