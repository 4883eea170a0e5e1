"""Fixed names of the graph model."""

# The 11 node kinds, spelled exactly as metapaths use them.
KNOWN_KINDS = (
    "Anatomy",
    "BiologicalProcess",
    "CellularComponent",
    "Compound",
    "Disease",
    "Gene",
    "MolecularFunction",
    "Pathway",
    "PharmacologicClass",
    "SideEffect",
    "Symptom",
)

# Name and kind given to a vertex that is only known as an edge endpoint.
PLACEHOLDER_NAME = "name"
PLACEHOLDER_KIND = "kind"

# Damping exponent of the degree-weighted path count.
DEFAULT_W = 0.4

# The standard compound-to-disease metapaths, as alternating kinds and short edge types.
STANDARD_METAPATHS = {
    "CbGbCtD": ("Compound", "CbG", "Gene", "CbG", "Compound", "CtD", "Disease"),
    "CbGaD": ("Compound", "CbG", "Gene", "DaG", "Disease"),
    "CiPCiCtD": ("Compound", "PCiC", "PharmacologicClass", "PCiC", "Compound", "CtD", "Disease"),
    "CrCtD": ("Compound", "CrC", "Compound", "CtD", "Disease"),
    "CtDrD": ("Compound", "CtD", "Disease", "DrD", "Disease"),
    "CrCrCtD": ("Compound", "CrC", "Compound", "CrC", "Compound", "CtD", "Disease"),
    "CpDpCtD": ("Compound", "CpD", "Disease", "CpD", "Compound", "CtD", "Disease"),
    "CbGpPWpGaD": ("Compound", "CbG", "Gene", "GpPW", "Pathway", "GpPW", "Gene", "DaG", "Disease"),
    "CbGeAlD": ("Compound", "CbG", "Gene", "AeG", "Anatomy", "DlA", "Disease"),
    "CrCbGaD": ("Compound", "CrC", "Compound", "CbG", "Gene", "DaG", "Disease"),
    "CbGdCrCtD": ("Compound", "CbG", "Gene", "CdG", "Compound", "CrC", "Compound", "CtD", "Disease"),
}
