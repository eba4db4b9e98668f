"""Column functions shared by the operators."""

from energy_ledger.functions.power_factor import PF_BANDS, power_factor, register_pf_function

__all__ = ["PF_BANDS", "power_factor", "register_pf_function"]
