from fieldpost.cli import main

main()
