"""Output schemas of the core jobs: names, order and types are part of each job's interface."""

import pytest

from riskfeatures.plans import catalog

SCHEMAS = {
    "p2p_flow": (
        "struct<binary_user_id:bigint,amount_usd_in:decimal(38,4),order_count_in:bigint,"
        "distinct_sender_count:bigint,amount_usd_out:decimal(38,4),order_count_out:bigint,"
        "distinct_receiver_count:bigint>"
    ),
    "signup_features": (
        "struct<binary_user_id:bigint,residence:string,date_joined:date,gender:string,email:string,"
        "domain_popularity:double,email_verified:bigint,has_social_signup:bigint,"
        "is_affiliated:bigint,is_pa:bigint,is_affiliate:bigint,has_trade:bigint,has_deposit:bigint,"
        "has_withdrawal:bigint,count_real_bo_accounts:bigint,count_crypto_bo_accounts:bigint,"
        "count_fiat_bo_accounts:bigint,same_joined_birth:bigint,count_real_mt5_login:bigint>"
    ),
    "training_dataset": (
        "struct<binary_user_id:bigint,residence:string,date_joined:date,gender:string,email:string,"
        "domain_popularity:double,email_verified:bigint,has_social_signup:bigint,"
        "is_affiliated:bigint,is_pa:bigint,is_affiliate:bigint,has_trade:bigint,has_deposit:bigint,"
        "has_withdrawal:bigint,count_real_bo_accounts:bigint,count_crypto_bo_accounts:bigint,"
        "count_fiat_bo_accounts:bigint,same_joined_birth:bigint,count_real_mt5_login:bigint,"
        "label:bigint>"
    ),
    "activity_narrow": (
        "struct<date:date,binary_user_id:bigint,platform:string,action:string,action_count:bigint,"
        "value:decimal(38,4),action_suspiciency:double>"
    ),
    "activity_daily": (
        "struct<date:date,binary_user_id:bigint,deposit_count:bigint,withdrawal_count:bigint,"
        "deposit_value:decimal(38,4),withdrawal_value:decimal(38,4),deposit_risk:bigint,"
        "withdrawal_risk:bigint,deposit_major_currency:string,withdrawal_major_currency:string,"
        "trade_count:bigint,trade_pnl:decimal(38,4),trade_risk:double,"
        "trade_major_asset_type:string>"
    ),
    "activity_wide": (
        "struct<date:date,binary_user_id:bigint,deposit_count:bigint,deposit_value:decimal(38,4),"
        "deposit_risk:bigint,deposit_major_currency:string,deposit_major_pp:string,"
        "deposit_card_issuer_risk:double,withdrawal_count:bigint,withdrawal_value:decimal(38,4),"
        "withdrawal_risk:bigint,withdrawal_major_currency:string,withdrawal_major_pp:string,"
        "withdrawal_card_issuer_risk:double,trade_count:bigint,trade_pnl:decimal(38,4),"
        "trade_risk:double,trade_major_asset_type:string>"
    ),
    "activity_totals": (
        "struct<binary_user_id:bigint,bo_turnover_usd:decimal(38,4),"
        "bo_winning_turnover_usd:decimal(38,4),bo_pnl_usd:decimal(38,4),bo_win_count:bigint,"
        "bo_contract_count:bigint,deposit_usd:decimal(38,4),withdrawal_usd:decimal(38,4),"
        "deposit_count:bigint,withdrawal_count:bigint,mt5_pnl_usd:decimal(38,4),"
        "mt5_win_count:bigint,mt5_number_of_trades:bigint,card_issuer_popularity:double>"
    ),
    "user_daily_summary": (
        "struct<binary_user_id:bigint,date:date,bo_turnover_usd:decimal(38,4),"
        "cumulative_bo_turnover_usd:decimal(38,4),bo_winning_turnover_usd:decimal(38,4),"
        "cumulative_bo_winning_turnover_usd:decimal(38,4),bo_pnl_usd:decimal(38,4),"
        "cumulative_bo_pnl_usd:decimal(38,4),bo_win_count:bigint,cumulative_bo_win_count:bigint,"
        "bo_profit_percentage:double,cumulative_bo_profit_percentage:double,"
        "bo_contract_count:bigint,cumulative_bo_contract_count:bigint,deposit_usd:decimal(38,4),"
        "cumulative_deposit_usd:decimal(38,4),withdrawal_usd:decimal(38,4),"
        "cumulative_withdrawal_usd:decimal(38,4),deposit_count:bigint,"
        "cumulative_deposit_count:bigint,withdrawal_count:bigint,"
        "cumulative_withdrawal_count:bigint,mt5_pnl_usd:decimal(38,4),"
        "cumulative_mt5_pnl_usd:decimal(38,4),mt5_win_count:bigint,cumulative_mt5_win_count:bigint,"
        "mt5_contract_count:bigint,cumulative_mt5_contract_count:bigint,pnl_usd:decimal(38,4),"
        "cumulative_pnl_usd:decimal(38,4),contract_count:bigint,cumulative_contract_count:bigint>"
    ),
    "processor_risk_lookup": (
        "struct<date:date,payment_processor_group:string,payment_processor:string,"
        "success_rate:double,risk_rank:bigint,level_rank:string>"
    ),
    "asset_win_rate": (
        "struct<asset:string,date:date,wins:bigint,contracts:bigint,risk_factor:double>"
    ),
    "top_cash_movers": (
        "struct<date:date,side:string,rank:int,binary_user_id:bigint,amount_usd:decimal(38,4),"
        "share:double>"
    ),
    "transfer_rings": (
        "struct<binary_user_id:bigint,component_id:bigint,component_size:bigint,"
        "component_transfers:bigint>"
    ),
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_output_schema(spark, sf0001, name):
    assert getattr(catalog, name)(spark, sf0001).schema.simpleString() == SCHEMAS[name]
