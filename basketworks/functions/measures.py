"""Association rule metrics computed from four basket counts."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def compute_rule_metrics(
    joint_col: str = "baskets",
    lhs_col: str = "antecedent_baskets",
    rhs_col: str = "consequent_baskets",
    total_col: str = "n_baskets",
) -> dict[str, Column]:
    """Return eight metrics by name from the joint, antecedent, consequent and total basket counts.

    Confidence and lift each use a single division of counts, so that rounding cannot shift
    a rule that is exactly on a threshold. Division by zero yields null, except that
    conviction is infinite when confidence is 1 and an undefined Zhang's metric is 0.
    """
    lhs_support, rhs_support, support = (
        f"try_divide({n}, {total_col})" for n in (lhs_col, rhs_col, joint_col)
    )
    confidence = f"try_divide({joint_col}, {lhs_col})"
    leverage = f"{support} - {lhs_support} * {rhs_support}"
    max_leverage = f"greatest({support} * (1 - {lhs_support}), {lhs_support} * ({rhs_support} - {support}))"
    conviction = f"try_divide(1 - {rhs_support}, 1 - {confidence})"
    formulas = {
        "antecedent_support": lhs_support,
        "consequent_support": rhs_support,
        "support": support,
        "confidence": confidence,
        "lift": f"try_divide(double({joint_col}) * {total_col}, double({lhs_col}) * {rhs_col})",
        "leverage": leverage,
        "conviction": f"if({confidence} = 1, double('Infinity'), {conviction})",
        "zhangs_metric": f"zeroifnull(try_divide({leverage}, {max_leverage}))",
    }
    return {name: expr(formula) for name, formula in formulas.items()}
